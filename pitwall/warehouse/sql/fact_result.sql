-- uses: facts
SELECT race_id, driver_id, driver_sk, team_sk, circuit_sk, race_sk, status_sk, season,
       grid, finish, points::DOUBLE AS points, laps, pit_stops, time_ms, places_gained, retired
FROM facts
