-- uses: status_categories
SELECT status_id, category, extended_category, category <> extended_category AS changed,
       count(result_id) AS result_rows
FROM status_categories LEFT JOIN results USING (status_id)
GROUP BY ALL
