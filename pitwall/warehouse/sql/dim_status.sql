-- uses: status_categories
SELECT row_number() OVER (ORDER BY status_id) AS status_sk,
       status_id, status_text AS description, category
FROM status_categories
