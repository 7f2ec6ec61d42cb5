-- uses: pit_stop_detail
SELECT selection, pit_stops,
       round_even(10 * sum(places_gained) / count(places_gained), 0) / 10 + 0 AS avg_gain,
       avg(finish) AS avg_finish, count(*) AS n
FROM (SELECT unnest(['all', era]) AS selection, * FROM pit_stop_detail)
WHERE pit_stops <= 5
GROUP BY selection, pit_stops
HAVING n >= 50
