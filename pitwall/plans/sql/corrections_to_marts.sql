-- uses: corrected_facts, season_summary
WITH corrected AS (
    SELECT season, t.name AS team, t.era, count(*) AS entries,
           sum(points::DECIMAL(5, 2))::DOUBLE AS points, count(*) FILTER (finish = 1) AS wins,
           rank() OVER (PARTITION BY season ORDER BY sum(points::DECIMAL(5, 2)) DESC) AS standing
    FROM corrected_facts JOIN dim_team t USING (team_id) JOIN dim_race USING (race_id)
    WHERE season IS NOT NULL
    GROUP BY season, t.name, t.era
)
SELECT coalesce(b.season, a.season) AS season, coalesce(b.team, a.team) AS team,
       coalesce(b.era, a.era) AS era,
       CASE WHEN b.season IS NULL THEN 'added' WHEN a.season IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       b.entries AS entries_before, a.entries AS entries_after,
       b.points AS points_before, a.points AS points_after, b.wins AS wins_before,
       a.wins AS wins_after, b.standing AS standing_before, a.standing::INTEGER AS standing_after
FROM season_summary b
FULL JOIN corrected a
    ON a.season = b.season AND a.team IS NOT DISTINCT FROM b.team AND a.era IS NOT DISTINCT FROM b.era
WHERE (b.entries, b.points, b.wins, b.standing)
      IS DISTINCT FROM (a.entries, a.points, a.wins, a.standing)
