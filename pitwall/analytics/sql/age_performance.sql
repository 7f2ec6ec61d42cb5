-- uses: fact_ages
SELECT era, age, count(*) AS entries, count(DISTINCT driver_id) AS drivers,
       count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS podiums,
       avg(finish) AS avg_finish
FROM fact_ages
GROUP BY era, age
