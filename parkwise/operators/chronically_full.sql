WITH {occupancy_facts_cte},
g AS (
    SELECT carpark_id, lot_type, weekday, bucket_minute, count(*) AS samples,
        count(*) FILTER (WHERE is_full) AS full_samples, count(DISTINCT local_date) AS days
    FROM facts WHERE is_full IS NOT NULL GROUP BY ALL
)
SELECT *, full_samples / samples AS full_share FROM g
WHERE 5 * full_samples >= 4 * samples AND days >= 3
