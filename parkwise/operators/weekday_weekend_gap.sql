WITH {occupancy_facts_cte},
g AS (
    SELECT carpark_id, lot_type,
        avg(CASE WHEN weekday < 5 THEN occupancy END) AS weekday_mean,
        avg(CASE WHEN weekday >= 5 THEN occupancy END) AS weekend_mean,
        count(*) AS readings
    FROM facts WHERE occupancy IS NOT NULL GROUP BY carpark_id, lot_type
)
SELECT carpark_id, lot_type, weekday_mean, weekend_mean, weekend_mean - weekday_mean AS gap, readings FROM g
