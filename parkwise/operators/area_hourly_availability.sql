WITH {occupancy_facts_cte}
SELECT area, local_date, CAST(bucket_minute / 60 AS INTEGER) AS local_hour,
    count(DISTINCT carpark_id) AS carparks, count(*) AS readings,
    avg(lots_available) AS mean_lots_available, avg(occupancy) AS mean_occupancy
FROM facts WHERE area IS NOT NULL AND area <> ''
GROUP BY area, local_date, CAST(bucket_minute / 60 AS INTEGER)
