-- uses: delivered_results
SELECT * EXCLUDE (line_id, extended_category) FROM delivered_results
QUALIFY line_id = min(line_id) OVER (PARTITION BY race_id, driver_id)
