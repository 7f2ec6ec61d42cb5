-- uses: running_standings
WITH last_round AS (
    SELECT * FROM running_standings
    WHERE standing <= 10
    QUALIFY round = max(round) OVER (PARTITION BY season)
)
SELECT season,
       row_number() OVER (PARTITION BY season
                          ORDER BY standing, driver, driver_id, race_id)::INTEGER AS place,
       round, standing, driver, team, total_points
FROM last_round
QUALIFY place <= 10
