SELECT row_number() OVER (ORDER BY r.points)::INTEGER AS place, r.points::DOUBLE AS points,
       count(*) AS n
FROM results r
WHERE r.points > 0
GROUP BY r.points
