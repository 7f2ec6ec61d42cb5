-- uses: complete_standings
WITH leads AS (
    SELECT season, round, first(driver_id ORDER BY standing, driver_id) AS leader,
           list(total_points ORDER BY standing) AS totals,
           leader IS DISTINCT FROM lag(leader) OVER (PARTITION BY season ORDER BY round) AS is_new
    FROM complete_standings
    GROUP BY season, round
)
SELECT season, count(*) AS rounds, last(leader ORDER BY round) AS champion_id,
       last(totals[1] ORDER BY round) AS points,
       last(totals[1] - totals[2] ORDER BY round) AS margin,
       count(*) FILTER (is_new) - 1 AS lead_changes, max(round) FILTER (is_new) AS led_from_round
FROM leads
GROUP BY season
