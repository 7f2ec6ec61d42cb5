-- uses: facts
WITH levels AS (
    SELECT 'season' AS level, era, season, category FROM facts
    UNION ALL SELECT 'era', era, NULL, category FROM facts
    UNION ALL SELECT 'total', NULL, NULL, category FROM facts
)
SELECT level, era, season, category, count(*) AS entries,
       100 * entries / sum(entries) OVER (PARTITION BY level, era, season) AS pct
FROM levels
GROUP BY level, era, season, category
