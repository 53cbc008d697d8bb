WITH {occupancy_facts_cte}
SELECT carpark_id, lot_type, snapshot_timestamp, lots_available, total_lots, capacity, capacity_source
FROM cap2
