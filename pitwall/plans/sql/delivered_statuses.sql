-- uses: csv_records
SELECT whole['statusId'] AS status_id, text['status'] AS status_text
FROM csv_records
WHERE file_name = 'status.csv' AND accepted AND status_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY status_id)
