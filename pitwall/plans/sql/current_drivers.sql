-- uses: csv_records
SELECT whole['driverId'] AS driver_id, text['driverRef'] AS driver_ref,
       try_cast(whole['number'] AS INTEGER) AS number, text['code'] AS code,
       regexp_replace(coalesce(text['forename'], '') || ' ' || coalesce(text['surname'], ''),
                      '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS full_name,
       CASE WHEN regexp_full_match(text['dob'], '\d{4}-\d\d-\d\d') AND text['dob'] >= '0001'
            THEN try_cast(text['dob'] AS DATE) END AS birth_date,
       text['nationality'] AS nationality, count(*) OVER same_driver AS versions,
       arg_min(folder, line_id) OVER same_driver AS first_folder, folder AS last_folder
FROM csv_records
WHERE file_name = 'drivers.csv' AND accepted AND driver_id IS NOT NULL
WINDOW same_driver AS (PARTITION BY driver_id)
QUALIFY line_id = max(line_id) OVER same_driver
