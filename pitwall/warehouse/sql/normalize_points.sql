-- uses: facts
SELECT race_id, driver_id, era, points::DOUBLE AS points, era_max,
       points::DOUBLE / nullif(era_max, 0) AS normalized_points
FROM facts
JOIN (SELECT era, max(points)::DOUBLE AS era_max FROM facts GROUP BY era) USING (era)
