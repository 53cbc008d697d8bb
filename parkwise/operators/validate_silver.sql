WITH c AS (
    SELECT
        count(*) FILTER (WHERE carpark_id IS NULL) AS carpark_id_not_null,
        count(*) FILTER (WHERE snapshot_timestamp IS NULL) AS snapshot_timestamp_not_null,
        count(*) FILTER (WHERE lot_type IS NULL) AS lot_type_not_null,
        count(*) FILTER (WHERE lots_available IS NULL) AS lots_available_not_null,
        count(*) FILTER (WHERE agency IS NULL) AS agency_not_null,
        count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS ingestion_timestamp_not_null,
        count(*) FILTER (WHERE source_filepath IS NULL) AS source_filepath_not_null,
        count(*) FILTER (WHERE lots_available < 0) AS lots_available_non_negative,
        count(*) FILTER (WHERE total_lots < 0) AS total_lots_non_negative,
        count(*) FILTER (WHERE lot_type IS NOT NULL AND lot_type NOT IN ('C', 'H', 'S', 'Y', 'unknown')) AS lot_type_allowed,
        count(*) FILTER (WHERE agency IS NOT NULL AND agency NOT IN ('HDB', 'LTA', 'URA')) AS agency_allowed
    FROM silver_history
)
SELECT rule, violations, violations = 0 AS passed
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE violations)
