-- uses: running_standings
SELECT * FROM running_standings WHERE standing <= 5
