SELECT grid, count(*) AS n, count(*) FILTER (position_order = 1) AS wins, 100 * wins / n AS pct_win
FROM results
WHERE grid BETWEEN 1 AND 10 AND position_order IS NOT NULL
GROUP BY grid
