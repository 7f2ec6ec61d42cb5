-- uses: team_efficiency_ranks
SELECT * FROM team_efficiency_ranks WHERE era_rank <= 3
