-- uses: winning_grids
WITH placed AS (
    SELECT 'pole' AS mode,
           row_number() OVER (ORDER BY median_grid, circuit, country, lat, lng) AS n, *
    FROM winning_grids WHERE located
    UNION ALL
    SELECT 'open', row_number() OVER (ORDER BY median_grid DESC, circuit, country, lat, lng), *
    FROM winning_grids WHERE located
)
SELECT mode, n::INTEGER AS place, circuit, country, lat, lng,
       wins, median_grid, p25_grid, p75_grid, pct_from_pole, worst_grid
FROM placed
WHERE n <= 15
