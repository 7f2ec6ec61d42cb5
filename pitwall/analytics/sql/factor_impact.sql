-- uses: facts
WITH observed AS (
    SELECT era, finish,
           unnest(['grid', 'pit_stops', 'team', 'driver', 'circuit']) AS factor,
           unnest([grid, pit_stops, team_id, driver_id, circuit_id]) AS level
    FROM facts
    WHERE grid > 0 AND finish IS NOT NULL
), centred AS (
    SELECT *, avg(finish) OVER (PARTITION BY era, factor) AS era_mean,
           avg(finish) OVER (PARTITION BY era, factor, level) AS level_mean
    FROM observed
)
SELECT era, factor, count(*) AS n, count(DISTINCT level) AS levels,
       sum((level_mean - era_mean) ** 2) / nullif(sum((finish - era_mean) ** 2), 0) AS explained
FROM centred
GROUP BY era, factor
