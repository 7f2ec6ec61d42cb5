-- uses: facts
SELECT *, CASE WHEN has_stop_data THEN pit_stops END AS known_pit_stops
FROM (
    SELECT race_id, driver_id, season,
           (season >= (SELECT min(race_year) FROM races JOIN pit_stops USING (race_id))) IS TRUE
               AS has_stop_data,
           pit_stops
    FROM facts
)
