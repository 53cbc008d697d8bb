WITH {occupancy_facts_cte},
seq AS (
    SELECT carpark_id, lot_type, snapshot_timestamp, total_lots,
        lag(total_lots) OVER (PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp) AS previous_total
    FROM obs WHERE total_lots IS NOT NULL
)
SELECT carpark_id, lot_type, snapshot_timestamp, previous_total, total_lots AS new_total
FROM seq WHERE previous_total IS NOT NULL AND previous_total <> total_lots
