SELECT 'grid_zero' AS check_name, count(*) FILTER (grid = 0) AS n,
       100 * n / nullif(count(*), 0) AS pct
FROM results
UNION ALL
SELECT 'finish_missing', count(*) FILTER (position_order IS NULL) AS n,
       100 * n / nullif(count(*), 0)
FROM results
