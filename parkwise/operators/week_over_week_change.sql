WITH {occupancy_facts_cte},
w AS (
    SELECT carpark_id, lot_type, CAST(local_date - weekday AS DATE) AS week_start,
        count(*) AS readings, avg(occupancy) AS mean_occupancy
    FROM facts GROUP BY ALL
)
SELECT a.carpark_id, a.lot_type, a.week_start, a.readings, a.mean_occupancy,
    b.mean_occupancy AS previous_mean, a.mean_occupancy - b.mean_occupancy AS change
FROM w a LEFT JOIN w b
  ON a.carpark_id = b.carpark_id AND a.lot_type = b.lot_type AND b.week_start = CAST(a.week_start - 7 AS DATE)
