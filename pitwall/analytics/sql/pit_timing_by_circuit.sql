-- uses: finishers_with_first_stop
SELECT circuit_id, least(ceil(10.0::DOUBLE * first_lap / laps), 10)::INTEGER AS tenth,
       count(*) AS entries, avg(first_lap) AS avg_first_lap,
       sum(places_gained) / entries AS avg_gain, count(*) FILTER (finish <= 3) AS podiums,
       rank() OVER (PARTITION BY circuit_id ORDER BY avg_gain DESC)::INTEGER AS gain_rank
FROM finishers_with_first_stop
WHERE laps > 0
GROUP BY circuit_id, tenth
HAVING entries >= 5
