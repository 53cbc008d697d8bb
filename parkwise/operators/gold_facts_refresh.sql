WITH {occupancy_facts_cte}
SELECT carpark_id, lot_type, snapshot_timestamp, local_date, weekday, bucket_minute, lots_available,
    capacity, capacity_source, occupancy, is_full, duplicates
FROM facts
