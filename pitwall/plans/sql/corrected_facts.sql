-- uses: facts
-- The facts after all corrections. A fact without one has no update_id.
WITH newest AS (
    SELECT race_id, driver_id, update_id, constructor_id AS team_id, status_id, grid,
           position_order AS finish, coalesce(points, 0)::DOUBLE AS points,
           coalesce(laps, 0) AS laps,
           (SELECT count(*) FROM pit_stops s
            WHERE s.race_id = u.race_id AND s.driver_id = u.driver_id)::INTEGER AS pit_stops,
           elapsed_ms AS time_ms, grid - position_order AS places_gained,
           category <> 'Finalizado' AS retired
    FROM result_updates u
    JOIN dim_status USING (status_id)
    SEMI JOIN drivers USING (driver_id)
    SEMI JOIN constructors USING (constructor_id)
    SEMI JOIN (SELECT race_id FROM races JOIN circuits USING (circuit_id)) USING (race_id)
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY update_id DESC) = 1
)
SELECT * FROM newest
UNION ALL
SELECT race_id, driver_id, NULL, team_id, status_id, grid, finish, points, laps, pit_stops,
       time_ms, places_gained, retired
FROM facts ANTI JOIN newest USING (race_id, driver_id)
