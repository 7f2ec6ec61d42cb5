-- uses: facts
-- Scaling before the division keeps exact halves exact, so that they round away from zero.
SELECT season, team, team_era AS era, count(*) AS entries, sum(points)::DOUBLE AS points,
       count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS podiums,
       round(10 * sum(finish) / count(finish)) / 10 AS avg_finish,
       count(*) FILTER (retired) AS retirements,
       round(1000 * retirements / entries) / 10 AS pct_retired,
       rank() OVER (PARTITION BY season ORDER BY sum(points) DESC)::INTEGER AS standing
FROM facts
WHERE season IS NOT NULL
GROUP BY season, team, team_era
