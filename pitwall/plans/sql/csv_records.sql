-- uses: csv_fields
-- Every data line, with maps from column name to its text and to its value as a number.
WITH cells AS (
    SELECT line_id, folder, file_name, header,
           well_quoted AND len(fields) <= len(header) AS accepted,
           [if(f IN ('', '\N', 'NA', 'NULL', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'None',
                     'null', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN',
                     '-1.#QNAN'), NULL, f) FOR f IN fields] AS texts,
           [if(regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
               try_cast(t AS DECIMAL(38, 18)), NULL) FOR t IN texts] AS numbers,
           list_distinct(header) AS names
    FROM csv_fields
    WHERE nth > 1
)
SELECT line_id, folder, file_name, accepted, len(header) - list_count(texts) AS null_cells,
       map(names, [texts[list_position(header, n)] FOR n IN names]) AS text,
       map(names, [try_cast(trunc(numbers[list_position(header, n)]) AS BIGINT) FOR n IN names])
           AS whole,
       try_cast(round(numbers[list_position(header, 'points')], 2) AS DECIMAL(5, 2)) AS points
FROM cells
