SELECT row_number() OVER (ORDER BY driver_id) AS driver_sk,
       driver_id, driver_ref, permanent_number AS number, driver_code AS code,
       regexp_replace(coalesce(forename, '') || ' ' || coalesce(surname, ''),
                      '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS full_name,
       CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob >= '0001'
            THEN try_cast(dob AS DATE) END AS birth_date,
       nationality
FROM drivers
