-- uses: histograms
WITH gains AS (SELECT grid - position_order AS gain FROM results WHERE grid > 0)
SELECT * EXCLUDE (scope), (SELECT min(gain) FROM gains) AS min_gain,
       (SELECT max(gain) FROM gains) AS max_gain,
       (SELECT median(gain::DOUBLE) FROM gains) AS median_gain
FROM histograms
WHERE scope = 'gain'
