WITH {occupancy_facts_cte},
seq AS (
    SELECT carpark_id, lot_type, snapshot_timestamp, coalesce(is_full, false) AS is_f,
        lag(snapshot_timestamp) OVER w AS prev_ts, coalesce(lag(is_full) OVER w, false) AS prev_full
    FROM facts
    WINDOW w AS (PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp)
),
marked AS (
    SELECT *, CASE WHEN is_f AND NOT (prev_full AND prev_ts IS NOT NULL
        AND epoch_us(snapshot_timestamp) - epoch_us(prev_ts) <= 30 * 60000000) THEN 1 ELSE 0 END AS is_start
    FROM seq WHERE is_f
),
grouped AS (
    SELECT *, sum(is_start) OVER (PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp) AS run_no
    FROM marked
)
SELECT carpark_id, lot_type, min(snapshot_timestamp) AS run_start, max(snapshot_timestamp) AS run_end,
    count(*) AS readings,
    CAST(floor((epoch_us(max(snapshot_timestamp)) - epoch_us(min(snapshot_timestamp))) / 60000000) AS BIGINT) AS minutes
FROM grouped GROUP BY carpark_id, lot_type, run_no
