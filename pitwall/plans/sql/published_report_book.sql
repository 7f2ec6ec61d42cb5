-- uses: standings_progression, team_efficiency, winning_grid_by_circuit
-- uses: winner_age_trend, season_summary
SELECT * FROM (
    SELECT 'standings_progression',
           row_number() OVER (ORDER BY round, standing, driver, driver_id, race_id),
           driver, race_name, total_points
        FROM standings_progression WHERE season = 2023
    UNION ALL SELECT 'team_efficiency', row_number() OVER (ORDER BY era, era_rank, team),
           team, era, pct_finished
        FROM team_efficiency
    UNION ALL SELECT 'winning_grid_by_circuit',
           row_number() OVER (ORDER BY median_grid, circuit, country), circuit, country, median_grid
        FROM winning_grid_by_circuit
    UNION ALL SELECT 'winner_age_trend', row_number() OVER (ORDER BY season),
           season::VARCHAR, era, avg_age
        FROM winner_age_trend
    UNION ALL SELECT 'season_summary', row_number() OVER (ORDER BY standing, team, era),
           team, era, points
        FROM season_summary WHERE season = 2023
) AS book (report, "position", "label", detail, "value")
