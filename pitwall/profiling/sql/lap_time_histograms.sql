-- uses: histograms
SELECT scope, bin, bin_low / 1000 AS bin_low, bin_high / 1000 AS bin_high, n
FROM histograms
WHERE scope IN ('all', 'trimmed')
