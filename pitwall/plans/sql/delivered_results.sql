-- uses: csv_records, csv_results_ingest, current_drivers, eras
-- uses: delivered_statuses as statuses, status_categories
-- Every delivered result that passes the five lookups, with its keys and attributes.
WITH masters AS (
    SELECT file_name, whole[id_column] AS id, arg_max(whole, line_id) AS whole,
           row_number() OVER (PARTITION BY file_name ORDER BY id) AS sk
    FROM csv_records
    JOIN (VALUES ('drivers.csv', 'driverId'), ('constructors.csv', 'constructorId'),
                 ('circuits.csv', 'circuitId'), ('races.csv', 'raceId'), ('status.csv', 'statusId'))
        AS ids (file_name, id_column) USING (file_name)
    WHERE accepted AND id IS NOT NULL
    GROUP BY file_name, id
), calendar AS (
    SELECT id AS race_id, sk AS race_sk, try_cast(whole['year'] AS INTEGER) AS season,
           whole['circuitId'] AS circuit_id
    FROM masters WHERE file_name = 'races.csv'
), activity AS (
    SELECT whole['constructorId'] AS constructor_id, coalesce(median(season::DOUBLE), 0) AS mid_year
    FROM csv_records LEFT JOIN calendar ON race_id = whole['raceId']
    WHERE file_name = 'constructor_results.csv' AND accepted
    GROUP BY ALL
), stops AS (
    SELECT whole['raceId'] AS race_id, whole['driverId'] AS driver_id, count(*) AS n
    FROM csv_records WHERE file_name = 'pit_stops.csv' AND accepted GROUP BY ALL
)
SELECT line_id, race_id, driver_id, d.sk AS driver_sk, t.sk AS team_sk, c.sk AS circuit_sk, race_sk,
       s.sk AS status_sk, season, grid, position_order AS finish, coalesce(points, 0) AS points,
       coalesce(laps, 0) AS laps, coalesce(stops.n, 0)::INTEGER AS pit_stops,
       milliseconds AS time_ms, grid - position_order AS places_gained,
       category <> 'Finalizado' AS retired, full_name AS driver, era AS team_era,
       category, extended_category
FROM csv_results_ingest
JOIN calendar USING (race_id)
JOIN current_drivers USING (driver_id)
JOIN status_categories USING (status_id)
LEFT JOIN stops USING (race_id, driver_id)
LEFT JOIN activity USING (constructor_id)
LEFT JOIN eras ON mid_year > after AND mid_year <= up_to
JOIN masters d ON d.file_name = 'drivers.csv' AND d.id = driver_id
JOIN masters t ON t.file_name = 'constructors.csv' AND t.id = constructor_id
JOIN masters c ON c.file_name = 'circuits.csv' AND c.id = circuit_id
JOIN masters s ON s.file_name = 'status.csv' AND s.id = status_id
