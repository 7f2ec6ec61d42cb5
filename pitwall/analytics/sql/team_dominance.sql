-- uses: facts
WITH shares AS (
    SELECT season, team_id,
           rank() OVER (PARTITION BY season ORDER BY sum(points) DESC)::INTEGER AS standing,
           sum(points)::DOUBLE AS points,
           sum(points) / sum(sum(points)) OVER (PARTITION BY season) AS points_share
    FROM facts
    WHERE season IS NOT NULL
    GROUP BY season, team_id
    HAVING sum(points) > 0
), leaders AS (
    SELECT *, sum(points_share ** 2) OVER (PARTITION BY season) AS concentration
    FROM shares
    QUALIFY standing <= 3
), marked AS (
    SELECT *, lag(season) OVER (PARTITION BY team_id ORDER BY season) = season - 1 AS goes_on
    FROM leaders
)
SELECT * EXCLUDE (goes_on),
       season + 1 - max(CASE WHEN goes_on THEN NULL ELSE season END)
           OVER (PARTITION BY team_id ORDER BY season) AS years_running
FROM marked
