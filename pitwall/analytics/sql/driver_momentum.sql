-- uses: facts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY season, driver_id ORDER BY round, race_id) AS nth
    FROM facts
    WHERE season IS NOT NULL AND round IS NOT NULL
)
SELECT race_id, driver_id, season, round, points::DOUBLE AS points,
       avg(points) OVER (starts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form,
       (nth - max(CASE WHEN points > 0 THEN 0 ELSE nth END) OVER starts)::INTEGER AS scoring_streak
FROM numbered
WINDOW starts AS (PARTITION BY season, driver_id ORDER BY nth)
