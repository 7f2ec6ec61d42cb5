-- uses: facts
SELECT team_id, team_sk, 'Desconocido' AS era, count(result_id) AS facts,
       coalesce(sum(points), 0)::DOUBLE AS points, 0::BIGINT AS pit_stops
FROM dim_team LEFT JOIN facts USING (team_id, team_sk)
GROUP BY team_id, team_sk
