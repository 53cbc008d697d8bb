-- Per car park, the latest silver row with finite coordinates (smallest latitude, then longitude).
loc_ranked AS (
    SELECT carpark_id, location_latitude AS latitude, location_longitude AS longitude,
        row_number() OVER (PARTITION BY carpark_id
            ORDER BY snapshot_timestamp DESC, location_latitude, location_longitude) AS rn
    FROM silver_history
    WHERE isfinite(location_latitude) AND isfinite(location_longitude)
),
locations AS (SELECT carpark_id, latitude, longitude FROM loc_ranked WHERE rn = 1)
