SELECT check_name, missing_id, count(*) AS orphans, min(row_id) AS first_row_id
FROM (
    SELECT 'results.driver_id', driver_id, result_id
        FROM results ANTI JOIN drivers USING (driver_id)
    UNION ALL SELECT 'results.constructor_id', constructor_id, result_id
        FROM results ANTI JOIN constructors USING (constructor_id)
    UNION ALL SELECT 'results.race_id', race_id, result_id
        FROM results ANTI JOIN races USING (race_id)
    UNION ALL SELECT 'results.status_id', status_id, result_id
        FROM results ANTI JOIN statuses USING (status_id)
    UNION ALL SELECT 'races.circuit_id', circuit_id, race_id
        FROM races ANTI JOIN circuits USING (circuit_id)
) AS broken (check_name, missing_id, row_id)
GROUP BY check_name, missing_id
