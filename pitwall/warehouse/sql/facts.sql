-- uses: resolved_results
SELECT * FROM resolved_results
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1
