-- uses: lap_time_outliers, pit_stop_coverage, raw_orphan_report
WITH findings AS (
    SELECT count(*) AS result_rows, count(*) FILTER (grid = 0) AS grid_zero,
           count(*) - count(position_order) AS finish_missing,
           max(grid) FILTER (grid > 0) AS grid_max, count(*) FILTER (grid > 26) AS grid_over_26,
           min(gain) AS gain_min, median(gain::DOUBLE) AS gain_median, max(gain) AS gain_max,
           100 * avg((position_order = 1)::INTEGER) FILTER (grid = 1) AS pole_win_pct,
           (SELECT p01 FROM lap_time_outliers) AS lap_p01,
           (SELECT p99 FROM lap_time_outliers) AS lap_p99,
           (SELECT n_low FROM lap_time_outliers) AS laps_low,
           (SELECT n_high FROM lap_time_outliers) AS laps_high,
           (SELECT max(years_before_coverage) FROM pit_stop_coverage) AS years_before_coverage,
           (SELECT sum(orphans) FROM raw_orphan_report) AS orphans
    FROM (SELECT *, CASE WHEN grid > 0 THEN grid - position_order END AS gain FROM results)
)
SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM findings)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
