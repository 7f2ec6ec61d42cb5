-- uses: facts
SELECT * FROM facts
JOIN (SELECT race_id, driver_id, min(lap) AS first_lap FROM pit_stops WHERE lap > 0 GROUP BY ALL)
    USING (race_id, driver_id)
WHERE NOT retired AND season >= 1994 AND grid > 0 AND finish IS NOT NULL
