-- uses: facts
SELECT team, description, count(*) AS failures, count(DISTINCT driver_id) AS drivers,
       sum(laps)::BIGINT AS laps
FROM facts
WHERE season = 2023 AND category = 'Abandono mecanico'
GROUP BY team, description
