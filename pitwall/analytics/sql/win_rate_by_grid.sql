-- uses: pit_stop_detail
SELECT selection, grid,
       round_even(1000 * count(*) FILTER (finish = 1) / count(*), 0) / 10 AS pct_win, count(*) AS n
FROM (SELECT unnest(['all', era]) AS selection, * FROM pit_stop_detail)
WHERE grid <= 10
GROUP BY selection, grid
HAVING n >= 30
