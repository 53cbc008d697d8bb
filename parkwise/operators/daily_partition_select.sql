-- The earliest folder day among current feed files, then that day's hour folders 00 to 23.
WITH cur AS (
    SELECT object_key FROM bronze_objects GROUP BY object_key
),
feed AS (
    SELECT object_key,
        regexp_extract(object_key, '^level=bronze/source=(lta|hdb)/', 1) AS source,
        TRY_CAST(
            regexp_extract(object_key, '^level=bronze/source=(lta|hdb)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/', 2) || '-' ||
            regexp_extract(object_key, '^level=bronze/source=(lta|hdb)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/', 3) || '-' ||
            regexp_extract(object_key, '^level=bronze/source=(lta|hdb)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/', 4)
            AS DATE) AS folder_day,
        CAST(regexp_extract(object_key, '^level=bronze/source=(lta|hdb)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/', 5) AS INTEGER) AS hour
    FROM cur
    WHERE regexp_matches(object_key, '^level=bronze/source=(lta|hdb)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/')
      AND NOT suffix(object_key, '/')
),
first_day AS (SELECT min(folder_day) AS d FROM feed WHERE folder_day IS NOT NULL)
SELECT object_key, d AS run_day, source, hour
FROM feed, first_day
WHERE folder_day = d AND hour BETWEEN 0 AND 23
