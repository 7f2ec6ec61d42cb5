-- uses: winning_grids
SELECT * EXCLUDE (located, lat, lng) FROM winning_grids WHERE NOT located
