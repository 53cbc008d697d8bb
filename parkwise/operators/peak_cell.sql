WITH {occupancy_facts_cte},
profile AS (
    SELECT carpark_id, lot_type, weekday, bucket_minute, count(*) AS samples, avg(occupancy) AS mean_occupancy
    FROM facts GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY carpark_id, lot_type
        ORDER BY round(mean_occupancy, 9) DESC, weekday, bucket_minute) AS rn
    FROM profile WHERE mean_occupancy IS NOT NULL
)
SELECT carpark_id, lot_type, weekday, bucket_minute, mean_occupancy, samples FROM ranked WHERE rn = 1
