-- uses: facts
SELECT r.season, r.round, driver_id, bool_or(f.round = r.round) AS entered,
       sum(points)::DOUBLE AS total_points, count(*) FILTER (finish = 1) AS wins,
       rank() OVER (PARTITION BY r.season, r.round ORDER BY sum(points) DESC, wins DESC)::INTEGER
           AS standing
FROM (SELECT DISTINCT season, round FROM facts) r
JOIN facts f ON f.season = r.season AND f.round <= r.round
GROUP BY r.season, r.round, driver_id
