SELECT carpark_id, agency, area, development, location_latitude, location_longitude,
    min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen, count(*) AS row_count
FROM silver_history
GROUP BY carpark_id, agency, area, development, location_latitude, location_longitude
