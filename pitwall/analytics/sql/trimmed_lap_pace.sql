-- uses: judged_laps
SELECT race_id, driver_id, count(*) AS laps, min(elapsed_ms) AS best_ms,
       avg(elapsed_ms) AS mean_ms, median(elapsed_ms::DOUBLE) AS median_ms,
       median_ms - min(median_ms) OVER (PARTITION BY race_id) AS gap_ms,
       rank() OVER (PARTITION BY race_id ORDER BY median_ms)::INTEGER AS pace_rank
FROM judged_laps
WHERE elapsed_ms BETWEEN low AND high
GROUP BY race_id, driver_id
