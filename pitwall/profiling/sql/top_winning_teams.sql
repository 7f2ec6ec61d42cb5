SELECT row_number() OVER (ORDER BY count(*) DESC, constructor_name)::INTEGER AS place,
       constructor_name AS team, count(*) AS wins
FROM results JOIN constructors USING (constructor_id)
WHERE position_order = 1 AND constructor_name IS NOT NULL
GROUP BY constructor_name
QUALIFY place <= 10
