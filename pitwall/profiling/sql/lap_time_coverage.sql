WITH covered AS (
    SELECT race_year AS year, count(*) AS records
    FROM lap_times JOIN races USING (race_id)
    WHERE race_year IS NOT NULL
    GROUP BY race_year
)
SELECT *, (SELECT count(DISTINCT race_year) FROM races
           WHERE race_year < (SELECT min(year) FROM covered)) AS years_before_coverage
FROM covered
