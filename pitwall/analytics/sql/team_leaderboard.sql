-- uses: season_summary
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY season
                                 ORDER BY standing, team NULLS LAST, era NULLS LAST) AS place
    FROM season_summary
)
SELECT season, place::INTEGER AS place, standing, team, era, points, wins, podiums,
       retirements, avg_finish,
       CASE WHEN place <= 10 THEN round_even(points, 0)::BIGINT END AS rounded_points,
       place <= 8 AS top_eight
FROM placed
WHERE place <= 15
