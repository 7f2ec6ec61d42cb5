-- uses: csv_records
WITH files AS (
    SELECT source, count(DISTINCT folder) AS files
    FROM unnest([
        'races', 'results', 'drivers', 'constructors', 'circuits', 'pit_stops', 'lap_times',
        'qualifying', 'driver_standings', 'constructor_standings', 'constructor_results',
        'seasons', 'status', 'sprint_results'
    ]) AS expected (source)
    LEFT JOIN csv_lines ON file_name = source || '.csv'
    GROUP BY source
)
SELECT source, files, (SELECT count(DISTINCT folder) FROM csv_lines) - files AS folders_missing,
       count(*) FILTER (accepted) AS records, count(*) FILTER (NOT accepted) AS quarantined,
       coalesce(sum(null_cells) FILTER (accepted), 0)::BIGINT AS null_cells
FROM files LEFT JOIN csv_records ON file_name = source || '.csv'
GROUP BY source, files
