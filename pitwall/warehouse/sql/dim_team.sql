-- uses: eras
WITH activity AS (
    SELECT constructor_id, coalesce(median(race_year::DOUBLE), 0) AS median_year
    FROM constructor_results LEFT JOIN races USING (race_id)
    GROUP BY constructor_id
)
SELECT row_number() OVER (ORDER BY constructor_id) AS team_sk,
       constructor_id AS team_id, constructor_ref AS team_ref, constructor_name AS name,
       nationality, era
FROM constructors
LEFT JOIN activity USING (constructor_id)
LEFT JOIN eras ON median_year > after AND median_year <= up_to
