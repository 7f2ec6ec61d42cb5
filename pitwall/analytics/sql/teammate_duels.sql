-- uses: facts
SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (NOT a.retired AND NOT b.retired AND a.finish < b.finish) AS a_ahead,
       count(*) FILTER (NOT a.retired AND NOT b.retired AND b.finish < a.finish) AS b_ahead,
       count(*) FILTER (0 < a.grid AND a.grid < b.grid) AS a_started_ahead,
       count(*) FILTER (0 < b.grid AND b.grid < a.grid) AS b_started_ahead,
       sum(a.points)::DOUBLE AS a_points, sum(b.points)::DOUBLE AS b_points
FROM facts a
JOIN facts b ON a.race_id = b.race_id AND a.team_id = b.team_id AND a.driver_id < b.driver_id
GROUP BY a.driver_id, b.driver_id
