-- uses: season_summary
SELECT * EXCLUDE (season, pct_retired, standing) FROM season_summary WHERE season = 2023
