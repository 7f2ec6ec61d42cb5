-- uses: headline_kpis, running_standings, pit_stop_detail, strategy_by_era
-- uses: team_efficiency_ranks, winning_grids, winner_age_trend, season_summary
SELECT mart, row_count, coalesce(total, 0) AS control_total
FROM (
    SELECT 'headline_kpis', count(*), sum(races)::DOUBLE FROM headline_kpis
    UNION ALL SELECT 'standings_progression', count(*), sum(total_points)
        FROM running_standings WHERE standing <= 10
    UNION ALL SELECT 'pit_stop_detail', count(*), sum(pit_stops) FROM pit_stop_detail
    UNION ALL SELECT 'strategy_by_era', count(*), sum(entries) FROM strategy_by_era
    UNION ALL SELECT 'team_efficiency', count(*), sum(entries) FROM team_efficiency_ranks
    UNION ALL SELECT 'winning_grid_by_circuit', count(*), sum(wins) FROM winning_grids WHERE located
    UNION ALL SELECT 'winner_age_trend', count(*), sum(wins) FROM winner_age_trend
    UNION ALL SELECT 'season_summary', count(*), sum(points) FROM season_summary
) AS marts (mart, row_count, total)
