-- uses: missing_parents
SELECT check_name, coalesce(sum(m.orphans), 0)::BIGINT AS orphans, count(m.orphans) = 0 AS ok
FROM (VALUES ('results.driver_id'), ('results.constructor_id'), ('results.race_id'),
             ('results.status_id'), ('races.circuit_id')) AS checks (check_name)
LEFT JOIN missing_parents m USING (check_name)
GROUP BY check_name
