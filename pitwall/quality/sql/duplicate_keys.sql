WITH keys (table_name, copies, versions) AS (
    SELECT 'results', count(*), count(DISTINCT (constructor_id, status_id, grid, position_order,
                                                points, laps, elapsed_ms, car_number))
        FROM results GROUP BY race_id, driver_id
    UNION ALL
    SELECT 'qualifying', count(*), count(DISTINCT (constructor_id, qualifying_position, q1, q2, q3))
        FROM qualifying GROUP BY race_id, driver_id
    UNION ALL
    SELECT 'constructor_results', count(*), count(DISTINCT row(points))
        FROM constructor_results GROUP BY race_id, constructor_id
    UNION ALL
    SELECT 'pit_stops', count(*), count(DISTINCT (lap, elapsed_ms, duration_text))
        FROM pit_stops GROUP BY race_id, driver_id, stop_no
    UNION ALL
    SELECT 'lap_times', count(*), count(DISTINCT (track_position, elapsed_ms))
        FROM lap_times GROUP BY race_id, driver_id, lap
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS duplicated_keys, row_count - distinct_keys AS surplus_rows,
       count(*) FILTER (versions > 1) AS conflicting_keys, duplicated_keys = 0 AS passed
FROM (VALUES ('results'), ('qualifying'), ('constructor_results'), ('pit_stops'), ('lap_times'))
    AS tables (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
