WITH timed AS (
    SELECT race_id, driver_id, lap, min(elapsed_ms) AS ms
    FROM lap_times WHERE elapsed_ms > 0 GROUP BY ALL
), assigned AS (
    SELECT t.*, 1 + count(DISTINCT s.lap)::INTEGER AS stint
    FROM timed t
    LEFT JOIN pit_stops s ON s.race_id = t.race_id AND s.driver_id = t.driver_id AND s.lap <= t.lap
    GROUP BY t.race_id, t.driver_id, t.lap, t.ms
    HAVING max(s.lap) IS DISTINCT FROM t.lap
)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(ms) AS mean_ms, CASE WHEN laps > 1 THEN regr_slope(ms, lap) END AS ms_per_lap
FROM assigned
GROUP BY race_id, driver_id, stint
