WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM results)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), rated AS (
    SELECT *, 100 * null_rows / (SELECT count(*) FROM results) AS pct_null
    FROM nulls WHERE null_rows > 0
)
SELECT *, pct_null > 10 AS critical,
       row_number() OVER (ORDER BY null_rows DESC, column_name)::INTEGER AS place
FROM rated
