-- uses: missing_parents
SELECT * FROM missing_parents
