WITH {occupancy_facts_cte},
seq AS (
    SELECT carpark_id, lot_type, snapshot_timestamp, lots_available,
        lag(snapshot_timestamp) OVER w AS prev_ts, lag(lots_available) OVER w AS prev_lots
    FROM obs
    WINDOW w AS (PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp)
),
marked AS (
    SELECT *, CASE WHEN prev_ts IS NOT NULL AND prev_lots = lots_available
        AND epoch_us(snapshot_timestamp) - epoch_us(prev_ts) <= 30 * 60000000 THEN 0 ELSE 1 END AS is_start
    FROM seq
),
grouped AS (
    SELECT *, sum(is_start) OVER (PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp) AS run_no
    FROM marked
)
SELECT carpark_id, lot_type, min(snapshot_timestamp) AS run_start, max(snapshot_timestamp) AS run_end,
    count(*) AS readings, min(lots_available) AS lots_available
FROM grouped GROUP BY carpark_id, lot_type, run_no HAVING count(*) >= 18
