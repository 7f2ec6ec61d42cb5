-- uses: facts
SELECT race_id, driver_id, pit_stops, grid, finish, places_gained, points::DOUBLE AS points,
       retired, team, circuit, season, era
FROM facts
WHERE pit_stops > 0 AND grid > 0 AND season >= 1994
