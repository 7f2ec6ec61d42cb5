-- uses: running_standings, final_standings
SELECT * FROM running_standings
SEMI JOIN (SELECT season, driver FROM final_standings WHERE place <= 5) USING (season, driver)
WHERE standing <= 10
