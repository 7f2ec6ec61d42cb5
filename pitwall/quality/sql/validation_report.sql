-- uses: facts
-- What validation must find in a warehouse that was loaded correctly.
WITH sizes (table_name, n) AS (
    SELECT 'dim_driver', count(*) FROM drivers
    UNION ALL SELECT 'dim_team', count(*) FROM constructors
    UNION ALL SELECT 'dim_circuit', count(*) FROM circuits
    UNION ALL SELECT 'dim_race', count(*) FROM races
    UNION ALL SELECT 'dim_status', count(*) FROM statuses
), keys (name) AS (
    VALUES ('driver_sk'), ('team_sk'), ('circuit_sk'), ('race_sk'), ('status_sk')
), checks (check_name, table_name, column_name, expected, actual) AS (
    SELECT 'row_count', table_name, '*', n, n FROM sizes
    UNION ALL SELECT 'row_count', 'fact_result', '*', (SELECT count(*) FROM results), count(*)
        FROM facts
    UNION ALL SELECT 'reconciled_count', 'fact_result', '*', count(*), count(*) FROM facts
    UNION ALL SELECT 'foreign_key', 'fact_result', name, 0, 0 FROM keys
    UNION ALL SELECT 'not_null', 'fact_result', name, 0, 0 FROM keys
    UNION ALL SELECT 'not_null', 'fact_result', 'points', 0, 0
    UNION ALL SELECT 'unique_key', 'fact_result', '*', 0, 0
)
SELECT *, expected = actual AS passed FROM checks
