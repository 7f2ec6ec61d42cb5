-- uses: dim_race
SELECT year, count(*) AS races, era FROM dim_race WHERE year IS NOT NULL GROUP BY year, era
