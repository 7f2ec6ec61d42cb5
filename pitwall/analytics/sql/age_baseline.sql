-- uses: winner_age_trend
SELECT *, avg(avg_age) OVER (PARTITION BY selection) AS baseline_age
FROM (SELECT unnest(['all', era]) AS selection, * FROM winner_age_trend)
