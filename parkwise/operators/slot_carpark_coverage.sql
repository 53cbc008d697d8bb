WITH t AS (SELECT count(DISTINCT snapshot_timestamp) AS slots_total FROM silver_history)
SELECT carpark_id, count(DISTINCT snapshot_timestamp) AS slots_seen, any_value(t.slots_total) AS slots_total,
    count(DISTINCT snapshot_timestamp) / any_value(t.slots_total) AS coverage,
    min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen
FROM silver_history, t GROUP BY carpark_id
