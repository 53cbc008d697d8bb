-- Shared CTEs: silver deduplicated per (carpark_id, lot_type, snapshot_timestamp),
-- capacity filled (reported, carried, observed), local UTC+8 cell and occupancy.
obs_ranked AS (
    SELECT s.*,
        row_number() OVER (
            PARTITION BY carpark_id, lot_type, snapshot_timestamp
            ORDER BY ingestion_timestamp DESC, lots_available ASC, total_lots DESC NULLS LAST,
                location_latitude ASC NULLS LAST, location_longitude ASC NULLS LAST,
                area ASC NULLS LAST, development ASC NULLS LAST, agency ASC NULLS LAST,
                source_filepath ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY carpark_id, lot_type, snapshot_timestamp) AS duplicates
    FROM silver_history s
),
obs AS (
    SELECT * EXCLUDE (rn) FROM obs_ranked WHERE rn = 1
),
cap AS (
    SELECT *,
        last_value(total_lots IGNORE NULLS) OVER (
            PARTITION BY carpark_id, lot_type ORDER BY snapshot_timestamp
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried,
        max(lots_available) OVER (PARTITION BY carpark_id, lot_type) AS observed
    FROM obs
),
cap2 AS (
    SELECT *,
        CAST(coalesce(total_lots, carried, observed) AS INTEGER) AS capacity,
        CASE WHEN total_lots IS NOT NULL THEN 'reported'
             WHEN carried IS NOT NULL THEN 'carried'
             ELSE 'observed' END AS capacity_source,
        epoch_us(snapshot_timestamp) + 28800000000 AS local_us
    FROM cap
),
facts AS (
    SELECT carpark_id, lot_type, snapshot_timestamp,
        CAST(DATE '1970-01-01' + CAST(floor(local_us / 86400000000) AS INTEGER) AS DATE) AS local_date,
        CAST((CAST(floor(local_us / 86400000000) AS BIGINT) + 3) % 7 AS INTEGER) AS weekday,
        CAST(floor((local_us % 86400000000) / 3600000000) * 60 AS INTEGER) AS bucket_minute,
        lots_available, total_lots, capacity, capacity_source,
        CASE WHEN capacity <> 0
             THEN least(greatest(1.0 - CAST(lots_available AS DOUBLE) / CAST(capacity AS DOUBLE), 0.0), 1.0)
        END AS occupancy,
        CASE WHEN capacity <> 0 THEN 20 * CAST(lots_available AS BIGINT) <= CAST(capacity AS BIGINT) END AS is_full,
        area, agency, duplicates
    FROM cap2
)
