-- uses: facts
SELECT r.result_id, r.race_id, r.driver_id,
       CASE WHEN d.driver_id IS NULL THEN 'unknown_driver'
            WHEN t.constructor_id IS NULL THEN 'unknown_team'
            WHEN races.race_id IS NULL THEN 'unknown_race'
            WHEN c.circuit_id IS NULL THEN 'unknown_circuit'
            WHEN s.status_id IS NULL THEN 'unknown_status'
            ELSE 'duplicate' END AS reason,
       CASE WHEN reason = 'duplicate' THEN f.result_id END AS kept_result_id
FROM results r
LEFT JOIN drivers d ON d.driver_id = r.driver_id
LEFT JOIN constructors t ON t.constructor_id = r.constructor_id
LEFT JOIN races ON races.race_id = r.race_id
LEFT JOIN circuits c ON c.circuit_id = races.circuit_id
LEFT JOIN statuses s ON s.status_id = r.status_id
LEFT JOIN facts f ON f.race_id = r.race_id AND f.driver_id = r.driver_id
WHERE r.result_id IS DISTINCT FROM f.result_id
