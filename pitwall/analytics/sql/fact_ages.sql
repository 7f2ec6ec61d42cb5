-- uses: facts
SELECT *, (year(race_date) - year(birth_date)
           - (strftime(race_date, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER)::INTEGER AS age
FROM facts
WHERE race_date IS NOT NULL AND birth_date IS NOT NULL
