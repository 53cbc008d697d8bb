WITH {carpark_locations_cte},
pairs AS (
    SELECT a.carpark_id AS carpark_a, b.carpark_id AS carpark_b,
        2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM locations a JOIN locations b ON a.carpark_id < b.carpark_id
)
SELECT * FROM pairs WHERE distance_m <= 1000
