-- uses: dim_driver, dim_team, dim_circuit, dim_race, dim_status
-- Every result that passes the five lookups, repeats included, with all its attributes.
SELECT result_id, race_id, driver_id, t.team_id, c.circuit_id, status_id,
       driver_sk, team_sk, circuit_sk, race_sk, status_sk,
       grid, position_order AS finish, coalesce(points, 0) AS points, coalesce(laps, 0) AS laps,
       coalesce(stops, 0)::INTEGER AS pit_stops, elapsed_ms AS time_ms,
       grid - position_order AS places_gained, category <> 'Finalizado' AS retired,
       r.season, r.round, r.era, r.race_name, r.race_date, full_name AS driver, birth_date,
       t.name AS team, t.era AS team_era, c.name AS circuit, country, lat, lng,
       description, category
FROM results
JOIN dim_driver USING (driver_id)
JOIN dim_team t ON t.team_id = constructor_id
JOIN dim_status USING (status_id)
JOIN dim_race r USING (race_id)
JOIN (SELECT race_id, circuit_id FROM races) AS venues USING (race_id)
JOIN dim_circuit c ON c.circuit_id = venues.circuit_id
LEFT JOIN (SELECT race_id, driver_id, count(*) AS stops FROM pit_stops GROUP BY ALL)
    USING (race_id, driver_id)
