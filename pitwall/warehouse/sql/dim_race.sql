-- uses: eras
SELECT row_number() OVER (ORDER BY race_id) AS race_sk,
       race_id,
       CASE WHEN regexp_full_match(race_date, '\d{4}-\d\d-\d\d') AND race_date >= '0001'
            THEN try_cast(race_date AS DATE) END AS race_date,
       race_year AS year, race_name, race_round AS round, race_year AS season, era
FROM races
JOIN eras ON coalesce(race_year, 0) > after AND coalesce(race_year, 0) <= up_to
