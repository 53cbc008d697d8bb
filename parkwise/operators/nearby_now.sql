WITH {occupancy_facts_cte}, {carpark_locations_cte},
cand AS (
    SELECT t.target_id, l.carpark_id,
        2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin(radians(l.latitude - t.latitude) / 2), 2)
            + cos(radians(t.latitude)) * cos(radians(l.latitude))
              * pow(sin(radians(l.longitude - t.longitude) / 2), 2)))) AS distance_m
    FROM destinations t, locations l
),
latest AS (
    SELECT carpark_id, snapshot_timestamp, lots_available, capacity, occupancy,
        row_number() OVER (PARTITION BY carpark_id ORDER BY snapshot_timestamp DESC) AS rn
    FROM facts WHERE lot_type = 'C'
)
SELECT c.target_id, c.carpark_id, c.distance_m, r.snapshot_timestamp, r.lots_available, r.capacity, r.occupancy
FROM cand c JOIN latest r ON r.carpark_id = c.carpark_id AND r.rn = 1
WHERE c.distance_m <= 1000
