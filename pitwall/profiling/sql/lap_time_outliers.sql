-- uses: judged_laps
SELECT count(*) AS n, max(low) / 1000 AS p01, max(high) / 1000 AS p99,
       count(*) FILTER (elapsed_ms < low) AS n_low, count(*) FILTER (elapsed_ms > high) AS n_high,
       count(*) FILTER (elapsed_ms BETWEEN low AND high) AS n_kept
FROM judged_laps
