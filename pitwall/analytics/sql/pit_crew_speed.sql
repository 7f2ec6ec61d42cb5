-- uses: facts
WITH stops AS (
    SELECT race_id, season, team_id, min(elapsed_ms) AS ms,
           ms - median(ms::DOUBLE) OVER (PARTITION BY race_id) AS excess
    FROM pit_stops JOIN facts USING (race_id, driver_id)
    WHERE elapsed_ms > 0
    GROUP BY race_id, driver_id, stop_no, season, team_id
)
SELECT season, team_id, count(*) AS stops, min(ms) AS best_ms,
       median(ms::DOUBLE) AS median_ms, median(excess) AS median_excess_ms
FROM stops
WHERE season IS NOT NULL
GROUP BY season, team_id
