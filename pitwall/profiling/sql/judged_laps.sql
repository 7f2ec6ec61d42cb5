-- Every timed lap beside the exact first and ninety-ninth percentile, which have two decimals.
SELECT *,
       round(quantile_cont(elapsed_ms::DOUBLE, 0.01) OVER (), 2) AS low,
       round(quantile_cont(elapsed_ms::DOUBLE, 0.99) OVER (), 2) AS high
FROM lap_times
WHERE elapsed_ms IS NOT NULL
