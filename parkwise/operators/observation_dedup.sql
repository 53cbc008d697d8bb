WITH {occupancy_facts_cte}
SELECT carpark_id, lot_type, snapshot_timestamp, lots_available, total_lots, location_latitude,
    location_longitude, area, development, agency, ingestion_timestamp, source_filepath, duplicates
FROM obs
