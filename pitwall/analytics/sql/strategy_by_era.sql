-- uses: facts
SELECT era, ['1 parada', '2 paradas', '3 paradas', '4+ paradas'][least(pit_stops, 4)] AS strategy,
       count(*) AS entries,
       round(10 * sum(finish) / entries) / 10 AS avg_finish,
       round(10 * sum(places_gained) / count(places_gained)) / 10 + 0 AS avg_gain,
       round(1000 * count(*) FILTER (finish = 1) / entries) / 10 AS pct_win,
       round(1000 * count(*) FILTER (finish <= 3) / entries) / 10 AS pct_podium,
       round(1000 * count(*) FILTER (retired) / entries) / 10 AS pct_retired
FROM facts
WHERE pit_stops > 0 AND finish IS NOT NULL AND season >= 1994
GROUP BY era, strategy
HAVING entries >= 30
