-- uses: facts
WITH rated AS (
    SELECT team_era AS era, team, count(*) AS entries,
           round(100 * sum(places_gained) / count(places_gained)) / 100 + 0 AS avg_gain,
           round(1000 * count(*) FILTER (NOT retired) / entries) / 10 AS pct_finished,
           round(1000 * count(*) FILTER (category = 'Abandono mecanico') / entries) / 10
               AS pct_mechanical,
           count(*) FILTER (finish = 1) AS wins
    FROM facts
    WHERE grid > 0
    GROUP BY team_era, team
    HAVING entries >= 20
)
SELECT era,
       rank() OVER (PARTITION BY era ORDER BY pct_finished DESC, avg_gain DESC NULLS FIRST)::INTEGER
           AS era_rank,
       * EXCLUDE (era)
FROM rated
