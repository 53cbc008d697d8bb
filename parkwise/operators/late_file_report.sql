WITH v AS (
    SELECT object_key, landed_at,
        TRY_CAST(regexp_extract(object_key, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', 1) || '-' ||
                 regexp_extract(object_key, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', 2) || '-' ||
                 regexp_extract(object_key, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', 3) AS DATE) AS folder_day
    FROM bronze_objects
    WHERE regexp_matches(object_key, 'year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/') AND NOT suffix(object_key, '/')
)
SELECT object_key, landed_at, folder_day,
    (epoch_us(landed_at) - (CAST(folder_day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000) / 3600000000.0 AS hours_late
FROM v
WHERE folder_day IS NOT NULL
  AND epoch_us(landed_at) >= (CAST(folder_day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000
