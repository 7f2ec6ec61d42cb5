WITH kept AS (
    SELECT *, count(*) OVER same_lap AS copies
    FROM lap_times
    WINDOW same_lap AS (PARTITION BY race_id, driver_id, lap)
    QUALIFY row_number() OVER (same_lap
                               ORDER BY elapsed_ms NULLS LAST, track_position NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY race_id, driver_id, lap) AS lap_sk,
       race_id, driver_id, lap, track_position, elapsed_ms / 1000 AS seconds, copies
FROM kept
