-- uses: facts
SELECT race_id, driver_id, coalesce(f.grid = 0, false) AS pit_lane_start,
       nullif(f.grid, 0) AS grid,
       CASE WHEN NOT retired THEN f.finish END AS finish,
       CASE WHEN NOT retired AND f.grid <> 0 THEN f.grid - f.finish END AS places_gained,
       time_ms, retired
FROM facts f
