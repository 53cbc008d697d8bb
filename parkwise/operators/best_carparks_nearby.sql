WITH {occupancy_facts_cte}, {carpark_locations_cte},
targets AS (
    SELECT target_id, latitude, longitude,
        CAST((CAST(floor((epoch_us(arrival) + 28800000000) / 86400000000) AS BIGINT) + 3) % 7 AS INTEGER) AS weekday,
        CAST(floor(((epoch_us(arrival) + 28800000000) % 86400000000) / 3600000000) * 60 AS INTEGER) AS bucket_minute
    FROM destinations WHERE arrival IS NOT NULL
),
cand AS (
    SELECT t.target_id, t.weekday, t.bucket_minute, l.carpark_id,
        2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin(radians(l.latitude - t.latitude) / 2), 2)
            + cos(radians(t.latitude)) * cos(radians(l.latitude))
              * pow(sin(radians(l.longitude - t.longitude) / 2), 2)))) AS distance_m
    FROM targets t, locations l
),
profile AS (
    SELECT carpark_id, weekday, bucket_minute, count(*) AS samples, avg(lots_available) AS mean_lots_available
    FROM facts WHERE lot_type = 'C' GROUP BY ALL
),
scored AS (
    SELECT c.target_id, c.carpark_id, c.distance_m, p.mean_lots_available, p.samples,
        row_number() OVER (PARTITION BY c.target_id
            ORDER BY round(p.mean_lots_available, 6) DESC, c.distance_m, c.carpark_id) AS rank
    FROM cand c JOIN profile p USING (carpark_id, weekday, bucket_minute)
    WHERE c.distance_m <= 1000
)
SELECT target_id, CAST(rank AS INTEGER) AS rank, carpark_id, distance_m, mean_lots_available, samples
FROM scored WHERE rank <= 5
