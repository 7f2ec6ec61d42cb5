WITH fenced AS (
    SELECT grid, quantile_cont(grid::DOUBLE, [0.25, 0.5, 0.75]) OVER () AS q,
           grid BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM results
    WHERE grid > 0
)
SELECT count(*) AS n, max(q[1]) AS p25, max(q[2]) AS median, max(q[3]) AS p75,
       min(grid) FILTER (inside) AS whisker_low, max(grid) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers, max(grid) AS max_grid,
       count(*) FILTER (grid > 26) AS over_26
FROM fenced
