-- uses: facts
WITH entries AS (
    SELECT race_id, driver_id, qualifying_position,
           list_min([60000 * try_cast(t[:-8] AS BIGINT) + 1000 * try_cast(t[-6:-5] AS BIGINT)
                     + try_cast(t[-3:] AS BIGINT)
                     FOR t IN [q1, q2, q3] IF regexp_full_match(t, '\d{1,2}:[0-5]\d\.\d{3}')])
               AS best_ms
    FROM qualifying
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY qualify_id) = 1
)
SELECT entries.*, best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms, grid, finish,
       CASE WHEN grid > 0 THEN grid - qualifying_position END AS grid_drop
FROM entries LEFT JOIN facts USING (race_id, driver_id)
