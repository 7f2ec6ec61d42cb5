-- uses: delivered_results
SELECT * EXCLUDE (line_id, driver, team_era, category, extended_category),
       extended_category AS category
FROM delivered_results
QUALIFY line_id = max(line_id) OVER (PARTITION BY race_id, driver_id)
