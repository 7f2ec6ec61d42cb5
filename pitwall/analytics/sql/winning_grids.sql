-- uses: facts
-- Winning starting places per circuit, with (located) and without coordinates in the grouping.
SELECT grouping(lat) = 0 AS located, circuit, country, lat, lng, count(*) AS wins,
       quantile_cont(grid::DOUBLE, 0.5) AS median_grid,
       quantile_cont(grid::DOUBLE, 0.25) AS p25_grid,
       quantile_cont(grid::DOUBLE, 0.75) AS p75_grid,
       p75_grid - p25_grid AS iqr_grid,
       round(1000 * count(*) FILTER (grid = 1) / wins) / 10 AS pct_from_pole,
       min(grid) AS best_grid, max(grid) AS worst_grid
FROM facts
WHERE finish = 1 AND grid > 0
GROUP BY GROUPING SETS ((circuit, country), (circuit, country, lat, lng))
HAVING wins >= 5
