-- uses: dim_race
WITH places AS (
    SELECT race_id, driver_id, lap, min(track_position) AS place
    FROM lap_times ANTI JOIN pit_stops USING (race_id, driver_id, lap)
    WHERE track_position > 0
    GROUP BY ALL
), runs AS (
    SELECT race_id, driver_id, a.lap, b.place AS was, a.place AS became
    FROM places a JOIN places b USING (race_id, driver_id)
    WHERE b.lap = a.lap - 1
), laps AS (
    SELECT race_id, lap, count(DISTINCT a.driver_id) AS cars,
           count(*) FILTER (a.was > b.was AND a.became < b.became) AS passes
    FROM runs a JOIN runs b USING (race_id, lap)
    GROUP BY ALL
)
SELECT circuit_id, era, count(DISTINCT race_id) AS races, sum(cars)::BIGINT AS car_laps,
       sum(passes)::BIGINT AS overtakes, 100 * overtakes / car_laps AS per_100_laps
FROM laps JOIN races USING (race_id) JOIN dim_race USING (race_id)
WHERE cars > 1 AND circuit_id IS NOT NULL
GROUP BY circuit_id, era
