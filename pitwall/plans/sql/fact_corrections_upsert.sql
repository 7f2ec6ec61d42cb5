-- uses: corrected_facts
SELECT c.* EXCLUDE (update_id),
       if(f.result_id IS NULL, TIMESTAMP '2025-05-01', TIMESTAMP '2025-01-01') AS loaded_at,
       CASE WHEN f.result_id IS NULL THEN 'inserted'
            WHEN update_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM corrected_facts c LEFT JOIN facts f USING (race_id, driver_id)
