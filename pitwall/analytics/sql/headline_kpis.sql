-- uses: facts
SELECT count(DISTINCT driver_id) AS drivers, count(DISTINCT team_id) AS teams,
       count(DISTINCT race_id) AS races, count(DISTINCT circuit_id) AS circuits,
       (SELECT min(race_year) FROM races) AS first_year,
       (SELECT max(race_year) FROM races) AS last_year
FROM facts
