WITH timed AS (
    SELECT race_id, driver_id, lap, min(elapsed_ms) AS ms
    FROM lap_times WHERE elapsed_ms > 0 AND lap > 1 GROUP BY ALL
), field AS (
    SELECT race_id, lap, median(ms::DOUBLE) AS ms FROM timed GROUP BY ALL HAVING count(*) >= 3
), slow AS (
    SELECT *, median(ms) OVER (PARTITION BY race_id) AS normal_ms
    FROM field QUALIFY 10 * ms > 13 * normal_ms
), spells AS (
    SELECT *, lap - row_number() OVER (PARTITION BY race_id ORDER BY lap) AS spell,
           (SELECT count(DISTINCT driver_id) FROM pit_stops p
            WHERE p.race_id = slow.race_id AND p.lap = slow.lap) AS stopped
    FROM slow
)
SELECT race_id, min(lap) AS first_lap, max(lap) AS last_lap, normal_ms,
       sum(ms - normal_ms) AS lost_ms, sum(stopped)::BIGINT AS stops
FROM spells
GROUP BY race_id, spell, normal_ms
