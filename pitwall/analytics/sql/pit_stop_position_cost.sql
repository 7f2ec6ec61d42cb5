WITH positions AS (
    SELECT race_id, driver_id, lap, min(track_position)::BIGINT AS place FROM lap_times GROUP BY ALL
), costs AS (
    SELECT DISTINCT race_id, driver_id, s.lap, later.place - earlier.place AS lost
    FROM pit_stops s
    JOIN positions earlier USING (race_id, driver_id)
    JOIN positions later USING (race_id, driver_id)
    WHERE earlier.lap = s.lap::BIGINT - 1 AND later.lap = s.lap::BIGINT + 1
)
SELECT circuit_id, count(*) AS stops, avg(lost) AS avg_places_lost,
       100 * count(*) FILTER (lost <= 0) / stops AS pct_free
FROM costs JOIN races USING (race_id)
WHERE lost IS NOT NULL AND circuit_id IS NOT NULL
GROUP BY circuit_id
