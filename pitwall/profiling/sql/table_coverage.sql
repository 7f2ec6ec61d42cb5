-- Each list holds a table's number of rows, and then the known values of each column.
WITH cells (table_name, filled) AS (
    SELECT 'races', [*COLUMNS(*)]
        FROM (SELECT count(*), count(COLUMNS(*)) FROM races)
    UNION ALL SELECT 'results', [*COLUMNS(*)]
        FROM (SELECT count(*), count(COLUMNS(*)) FROM results)
    UNION ALL SELECT 'drivers', [*COLUMNS(*)]
        FROM (SELECT count(*), count(COLUMNS(*)) FROM drivers)
    UNION ALL SELECT 'constructors', [*COLUMNS(*)]
        FROM (SELECT count(*), count(COLUMNS(*)) FROM constructors)
    UNION ALL SELECT 'circuits', [*COLUMNS(*)]
        FROM (SELECT count(*), count(COLUMNS(*)) FROM circuits)
    UNION ALL SELECT 'statuses', [*COLUMNS(*)]
        FROM (SELECT count(*), count(COLUMNS(*)) FROM statuses)
    UNION ALL SELECT 'pit_stops', [*COLUMNS(*)]
        FROM (SELECT count(*), count(COLUMNS(*)) FROM pit_stops)
    UNION ALL SELECT 'lap_times', [*COLUMNS(*)]
        FROM (SELECT count(*), count(COLUMNS(*)) FROM lap_times)
    UNION ALL SELECT 'qualifying', [*COLUMNS(*)]
        FROM (SELECT count(*), count(COLUMNS(*)) FROM qualifying)
    UNION ALL SELECT 'constructor_results', [*COLUMNS(*)]
        FROM (SELECT count(*), count(COLUMNS(*)) FROM constructor_results)
)
SELECT table_name, filled[1] AS row_count, (len(filled) - 1)::INTEGER AS column_count,
       len([n FOR n IN filled IF n < filled[1]])::INTEGER AS columns_with_nulls,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells,
       100 * null_cells / (row_count * column_count) AS pct_null
FROM cells
WHERE row_count > 0
