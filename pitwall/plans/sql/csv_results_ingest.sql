-- uses: csv_records
SELECT line_id, folder, whole['resultId'] AS result_id, whole['raceId'] AS race_id,
       whole['driverId'] AS driver_id, whole['constructorId'] AS constructor_id,
       whole['statusId'] AS status_id, try_cast(whole['grid'] AS INTEGER) AS grid,
       try_cast(whole['positionOrder'] AS INTEGER) AS position_order, points::DOUBLE AS points,
       try_cast(whole['laps'] AS INTEGER) AS laps, whole['milliseconds'] AS milliseconds
FROM csv_records
WHERE file_name = 'results.csv' AND accepted
