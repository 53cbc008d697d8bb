WITH {occupancy_facts_cte}, {carpark_locations_cte},
targets AS (
    SELECT target_id, latitude, longitude, arrival,
        CAST((CAST(floor((epoch_us(arrival) + 28800000000) / 86400000000) AS BIGINT) + 3) % 7 AS INTEGER) AS wd,
        CAST(floor(((epoch_us(arrival) + 28800000000) % 86400000000) / 600000000) * 10 AS INTEGER) AS tod
    FROM destinations WHERE arrival IS NOT NULL
),
cand AS (
    SELECT t.target_id, t.arrival, t.wd, t.tod, l.carpark_id,
        2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin(radians(l.latitude - t.latitude) / 2), 2)
            + cos(radians(t.latitude)) * cos(radians(l.latitude))
              * pow(sin(radians(l.longitude - t.longitude) / 2), 2)))) AS distance_m
    FROM targets t, locations l
),
readings AS (
    SELECT carpark_id, snapshot_timestamp, lots_available, occupancy,
        CAST((CAST(floor((epoch_us(snapshot_timestamp) + 28800000000) / 86400000000) AS BIGINT) + 3) % 7 AS INTEGER) AS wd,
        CAST(floor(((epoch_us(snapshot_timestamp) + 28800000000) % 86400000000) / 600000000) * 10 AS INTEGER) AS tod
    FROM facts WHERE lot_type = 'C'
),
m AS (
    SELECT c.target_id, c.carpark_id, c.distance_m, r.snapshot_timestamp, r.lots_available, r.occupancy,
        row_number() OVER (PARTITION BY c.target_id, c.carpark_id ORDER BY r.snapshot_timestamp DESC) AS rn
    FROM cand c JOIN readings r ON r.carpark_id = c.carpark_id AND r.wd = c.wd AND r.tod = c.tod
    WHERE c.distance_m <= 1000 AND r.snapshot_timestamp <= c.arrival
)
SELECT target_id, carpark_id, distance_m, snapshot_timestamp AS reading_time, lots_available, occupancy
FROM m WHERE rn = 1
