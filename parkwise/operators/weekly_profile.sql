WITH {occupancy_facts_cte}
SELECT carpark_id, lot_type, weekday, bucket_minute,
    count(*) AS samples,
    avg(lots_available) AS mean_lots_available,
    avg(occupancy) AS mean_occupancy,
    quantile_cont(occupancy, 0.1) AS p10_occupancy,
    quantile_cont(occupancy, 0.5) AS median_occupancy,
    quantile_cont(occupancy, 0.9) AS p90_occupancy
FROM facts
GROUP BY carpark_id, lot_type, weekday, bucket_minute
