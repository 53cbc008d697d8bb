WITH {occupancy_facts_cte},
per AS (
    SELECT area, carpark_id, count(*) AS readings, avg(occupancy) AS mean_occupancy
    FROM facts WHERE area IS NOT NULL AND area <> '' AND occupancy IS NOT NULL
    GROUP BY area, carpark_id
)
SELECT area, carpark_id,
    CAST(row_number() OVER (PARTITION BY area ORDER BY round(mean_occupancy, 9) DESC, carpark_id) AS INTEGER) AS rank,
    readings, mean_occupancy
FROM per
