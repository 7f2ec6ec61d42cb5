-- uses: team_efficiency
SELECT *, 'all' AS selection FROM team_efficiency
UNION ALL
SELECT *, era FROM team_efficiency WHERE era IS NOT NULL
