-- uses: stint_pace
WITH stints AS (
    SELECT driver_id, laps, floor(ms_per_lap + 1e-6) AS ms_lost,
           ms_lost > median(ms_lost) OVER () AS fading
    FROM stint_pace
)
SELECT driver_id, count(*) AS stints, count(*) FILTER (fading) AS fading_stints,
       CASE WHEN count(fading) = 0 THEN 'unknown'
            WHEN 2 * sum(laps) FILTER (fading) > sum(laps) FILTER (fading IS NOT NULL) THEN 'hard'
            ELSE 'gentle' END AS profile
FROM stints
GROUP BY driver_id
