-- uses: standings_progression, team_efficiency, winning_grid_by_circuit
-- uses: winner_age_trend, season_summary
SELECT report, row_count, coalesce(total, 0) AS control_total
FROM (
    SELECT 'standings_progression', count(*), sum(total_points)
        FROM standings_progression WHERE season = 2023
    UNION ALL SELECT 'team_efficiency', count(*), sum(entries) FROM team_efficiency
    UNION ALL SELECT 'winning_grid_by_circuit', count(*), sum(median_grid)
        FROM winning_grid_by_circuit
    UNION ALL SELECT 'winner_age_trend', count(*), sum(avg_age) FROM winner_age_trend
    UNION ALL SELECT 'season_summary', count(*), sum(points) FROM season_summary WHERE season = 2023
) AS reports (report, row_count, total)
