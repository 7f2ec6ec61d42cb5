SELECT row_number() OVER (ORDER BY circuit_id) AS circuit_sk,
       circuit_id, circuit_ref, circuit_name AS name, locality, country,
       CASE WHEN regexp_full_match(lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(lat AS DECIMAL(9, 6))::DOUBLE END AS lat,
       CASE WHEN regexp_full_match(lng, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(lng AS DECIMAL(9, 6))::DOUBLE END AS lng
FROM circuits
