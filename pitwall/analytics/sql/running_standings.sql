-- uses: facts
-- Every fact of a known season with its running total and its rank in the round.
WITH running AS (
    SELECT *, sum(points) OVER season_so_far AS total,
           points - lag(points, 1, 0) OVER season_so_far AS change
    FROM facts
    WHERE season IS NOT NULL
    WINDOW season_so_far AS (PARTITION BY season, driver
                             ORDER BY round NULLS LAST, driver_id, race_id)
)
SELECT season, round, race_id, driver_id, race_name, driver, team,
       points::DOUBLE AS round_points, total::DOUBLE AS total_points,
       rank() OVER (PARTITION BY season, round ORDER BY total DESC)::INTEGER AS standing,
       change::DOUBLE AS points_change
FROM running
