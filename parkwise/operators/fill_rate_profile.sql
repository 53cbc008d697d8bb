WITH {occupancy_facts_cte},
seq AS (
    SELECT carpark_id, lot_type, snapshot_timestamp, lots_available,
        lead(snapshot_timestamp) OVER w AS next_ts, lead(lots_available) OVER w AS next_lots,
        weekday, bucket_minute
    FROM facts
    WINDOW w AS (PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp)
),
pairs AS (
    SELECT *, lots_available - next_lots AS lost,
        (epoch_us(next_ts) - epoch_us(snapshot_timestamp)) / 60000000.0 AS minutes
    FROM seq WHERE next_ts IS NOT NULL AND epoch_us(next_ts) - epoch_us(snapshot_timestamp) <= 30 * 60000000
)
SELECT carpark_id, lot_type, weekday, bucket_minute, count(*) AS pairs, sum(lost) AS lots_lost,
    sum(minutes) AS minutes, sum(lost) / sum(minutes) AS rate
FROM pairs GROUP BY carpark_id, lot_type, weekday, bucket_minute
