-- uses: facts
SELECT driver_id, count(*) AS entries, count(DISTINCT team_id) AS teams,
       count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS podiums,
       count(*) FILTER (grid = 1) AS poles, sum(points)::DOUBLE AS points,
       min(season) AS first_season, max(season) AS last_season,
       first(team_id ORDER BY with_team DESC, team_id) AS main_team_id,
       rank() OVER (ORDER BY wins DESC, podiums DESC, sum(points) DESC) AS career_rank
FROM (SELECT *, count(*) OVER (PARTITION BY driver_id, team_id) AS with_team FROM facts)
GROUP BY driver_id
