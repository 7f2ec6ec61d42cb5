-- uses: judged_laps
-- Equal-width bins of four series of integers; lap times are in milliseconds.
WITH series AS (
    SELECT 'grid' AS scope, 30 AS bins, grid::HUGEINT AS x FROM results WHERE grid > 0
    UNION ALL SELECT 'gain', 50, grid - position_order FROM results
        WHERE grid > 0 AND position_order IS NOT NULL
    UNION ALL SELECT 'all', 100, elapsed_ms FROM judged_laps
    UNION ALL SELECT 'trimmed', 100, elapsed_ms FROM judged_laps
        WHERE elapsed_ms BETWEEN low AND high
), doubled_ranges AS (
    SELECT scope, bins, (min(x) = max(x))::INTEGER AS widening,
           2 * min(x) - widening AS origin, 2 * (max(x) - min(x) + widening) AS width
    FROM series
    GROUP BY scope, bins
), counts AS (
    SELECT scope, least((2 * x - origin) * bins // width, bins - 1) AS bin, count(*) AS n
    FROM series JOIN doubled_ranges USING (scope, bins)
    GROUP BY ALL
)
SELECT scope, bin::INTEGER AS bin, (origin + width * bin / bins) / 2 AS bin_low,
       (origin + width * (bin + 1) / bins) / 2 AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(bins)) AS bin FROM doubled_ranges)
LEFT JOIN counts USING (scope, bin)
