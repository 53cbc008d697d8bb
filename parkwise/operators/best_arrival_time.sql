WITH {occupancy_facts_cte},
profile AS (
    SELECT carpark_id, lot_type, weekday, bucket_minute, count(*) AS samples,
        avg(lots_available) AS mean_lots_available
    FROM facts GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY carpark_id, lot_type, weekday
        ORDER BY round(mean_lots_available, 6) DESC, bucket_minute) AS rn
    FROM profile
)
SELECT carpark_id, lot_type, weekday, bucket_minute, mean_lots_available, samples FROM ranked WHERE rn = 1
