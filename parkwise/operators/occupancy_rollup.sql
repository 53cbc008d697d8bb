WITH {occupancy_facts_cte}
SELECT CAST(3 - (grouping(agency) + grouping(lot_type) + grouping(weekday)) AS INTEGER) AS grouping_level,
    agency, lot_type, weekday, count(*) AS readings, avg(occupancy) AS mean_occupancy,
    avg(CASE WHEN is_full THEN 1.0 WHEN NOT is_full THEN 0.0 END) AS full_share
FROM facts
GROUP BY ROLLUP (agency, lot_type, weekday)
