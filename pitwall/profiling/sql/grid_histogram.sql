-- uses: histograms
SELECT * EXCLUDE (scope) FROM histograms WHERE scope = 'grid'
