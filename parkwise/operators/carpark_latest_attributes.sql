WITH {carpark_locations_cte},
last AS (
    SELECT carpark_id, max(snapshot_timestamp) AS last_seen, list_sort(list(DISTINCT lot_type)) AS lot_types
    FROM silver_history GROUP BY carpark_id
),
at_last AS (
    SELECT s.* FROM silver_history s JOIN last l
      ON s.carpark_id = l.carpark_id AND s.snapshot_timestamp = l.last_seen
),
attr AS (
    SELECT carpark_id,
        count(DISTINCT development) + max(CASE WHEN development IS NULL THEN 1 ELSE 0 END) AS zones
    FROM at_last GROUP BY carpark_id
),
attr_pick AS (
    SELECT carpark_id, agency, area, development,
        row_number() OVER (PARTITION BY carpark_id
            ORDER BY agency ASC NULLS LAST, area ASC NULLS LAST, development ASC NULLS LAST) AS rn
    FROM at_last
)
SELECT l.carpark_id, l.last_seen, p.agency, p.area, p.development, CAST(a.zones AS BIGINT) AS zones,
    loc.latitude, loc.longitude, l.lot_types
FROM last l
JOIN attr a USING (carpark_id)
JOIN attr_pick p ON p.carpark_id = l.carpark_id AND p.rn = 1
LEFT JOIN locations loc ON loc.carpark_id = l.carpark_id
