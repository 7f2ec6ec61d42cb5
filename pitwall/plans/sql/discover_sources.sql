-- uses: csv_fields
SELECT folder, file_name, array_to_string(header, '|') AS column_names,
       len(header)::INTEGER AS column_count, count(*) - 1 AS row_count,
       coalesce(string_agg(line_text, chr(10) ORDER BY line_id) FILTER (nth BETWEEN 2 AND 4), '')
           AS preview
FROM csv_fields
GROUP BY folder, file_name, header
