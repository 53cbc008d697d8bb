WITH {occupancy_facts_cte}
SELECT carpark_id, lot_type, local_date, count(*) AS readings,
    min(lots_available) AS min_lots_available, max(lots_available) AS max_lots_available,
    avg(lots_available) AS mean_lots_available, avg(occupancy) AS mean_occupancy,
    count(*) FILTER (WHERE is_full) AS full_readings,
    min(snapshot_timestamp) FILTER (WHERE is_full) AS first_full
FROM facts GROUP BY carpark_id, lot_type, local_date
