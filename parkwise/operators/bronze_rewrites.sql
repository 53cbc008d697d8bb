SELECT object_key, count(*) AS versions, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
    count(DISTINCT body) = 1 AS same_body
FROM bronze_objects
GROUP BY object_key
HAVING count(*) >= 2
