-- uses: facts
SELECT season, driver_id, count(*) AS entries, sum(points)::DOUBLE AS actual_points,
       sum(coalesce([8, 6, 4, 3, 2][place], 0))::BIGINT AS points_1950,
       sum(coalesce([9, 6, 4, 3, 2, 1][place], 0))::BIGINT AS points_1960,
       sum(coalesce([10, 6, 4, 3, 2, 1][place], 0))::BIGINT AS points_1991,
       sum(coalesce([10, 8, 6, 5, 4, 3, 2, 1][place], 0))::BIGINT AS points_2003,
       sum(coalesce([25, 18, 15, 12, 10, 8, 6, 4, 2, 1][place], 0))::BIGINT AS points_2010
FROM (SELECT *, CASE WHEN NOT retired AND finish > 0 THEN finish END AS place FROM facts)
WHERE season IS NOT NULL
GROUP BY season, driver_id
