-- uses: fact_ages
WITH seasons AS (
    SELECT era, season, count(*) AS wins, round(10 * sum(age) / wins) AS tenths,
           min(age) AS min_age, max(age) AS max_age, median(age::DOUBLE) AS median_age
    FROM fact_ages
    WHERE finish = 1 AND season IS NOT NULL
    GROUP BY era, season
)
SELECT era, season, wins, tenths / 10 AS avg_age, min_age, max_age, median_age,
       (tenths - lag(tenths) OVER (ORDER BY season)) / 10 AS age_change
FROM seasons
