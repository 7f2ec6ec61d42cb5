-- uses: eras
SELECT era, count(*) AS entries,
       count(*) FILTER (status_text IS DISTINCT FROM 'Finished') AS retirements,
       100 * retirements / entries AS pct_retired
FROM results
LEFT JOIN races USING (race_id)
LEFT JOIN statuses USING (status_id)
JOIN eras ON coalesce(race_year, 9999) > after AND coalesce(race_year, 9999) <= up_to
GROUP BY era
