WITH {occupancy_facts_cte},
series AS (
    SELECT carpark_id, lot_type, count(*) AS samples, var_samp(lots_available) AS var_lots_available,
        CASE WHEN count(occupancy) >= 2 THEN var_samp(occupancy) END AS var_occupancy
    FROM facts GROUP BY carpark_id, lot_type HAVING count(*) >= 2
),
cells AS (
    SELECT carpark_id, lot_type, avg(v) AS within_cell_var FROM (
        SELECT carpark_id, lot_type, weekday, bucket_minute, var_samp(occupancy) AS v
        FROM facts WHERE occupancy IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
    ) GROUP BY carpark_id, lot_type
),
m AS (SELECT s.*, c.within_cell_var FROM series s LEFT JOIN cells c USING (carpark_id, lot_type)),
v AS (
    SELECT 'volatile' AS ranking,
        CAST(row_number() OVER (ORDER BY round(var_occupancy, 9) DESC, carpark_id, lot_type) AS INTEGER) AS rank, *
    FROM m WHERE var_occupancy IS NOT NULL
),
p AS (
    SELECT 'predictable' AS ranking,
        CAST(row_number() OVER (ORDER BY round(within_cell_var, 9) ASC, carpark_id, lot_type) AS INTEGER) AS rank, *
    FROM m WHERE within_cell_var IS NOT NULL
)
SELECT ranking, rank, carpark_id, lot_type, samples, var_lots_available, var_occupancy, within_cell_var
FROM v WHERE rank <= 10
UNION ALL
SELECT ranking, rank, carpark_id, lot_type, samples, var_lots_available, var_occupancy, within_cell_var
FROM p WHERE rank <= 10
