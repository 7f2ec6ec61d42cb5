-- uses: facts
WITH awards AS (
    SELECT race_id, constructor_id AS team_id,
           first(coalesce(points, 0) ORDER BY constructor_result_id) AS awarded
    FROM constructor_results
    WHERE race_id IS NOT NULL AND constructor_id IS NOT NULL
    GROUP BY ALL
)
SELECT race_year AS season,
       count(*) FILTER (awarded = scored) AS agrees, count(*) FILTER (awarded <> scored) AS differs,
       count(*) - count(awarded) AS without_award, count(*) - count(scored) AS without_facts,
       coalesce(sum(awarded - scored), 0)::DOUBLE AS points_gap
FROM (SELECT race_id, team_id, sum(points) AS scored FROM facts GROUP BY ALL)
FULL JOIN awards USING (race_id, team_id)
LEFT JOIN races USING (race_id)
GROUP BY race_year
