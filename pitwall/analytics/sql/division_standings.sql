-- uses: facts
SELECT season, division_id, driver_id, driver, count(*) AS entries, sum(points)::DOUBLE AS points,
       count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS podiums,
       rank() OVER (PARTITION BY season, division_id
                    ORDER BY sum(points) DESC, count(*) FILTER (finish = 1) DESC)::INTEGER AS standing
FROM facts LEFT JOIN race_divisions USING (race_id)
WHERE season IS NOT NULL
GROUP BY season, division_id, driver_id, driver
