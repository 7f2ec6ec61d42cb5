-- Every non-blank line of a CSV file, split into unquoted fields, beside its file's header.
WITH split AS (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) AS nth,
           regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') AS well_quoted,
           [if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines
    WHERE ends_with(file_name, '.csv') AND regexp_matches(line_text, '[^\pZ\t-\r\x{85}]')
)
SELECT *, first(fields) OVER (PARTITION BY folder, file_name ORDER BY line_id) AS header
FROM split
