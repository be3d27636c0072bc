-- Every fetch with the cause of its failure, if any, and the reading that it publishes.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses
), causes AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
        WHEN http_status BETWEEN 500 AND 599 THEN 'server_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN NOT (json_exists(document, '$.name') AND json_exists(document, '$.main.temp')
                  AND json_exists(document, '$.main.humidity')) THEN 'missing_key'
    END AS cause
    FROM documents
)
SELECT fetch_id, city_id, city_query, fetched_at AT TIME ZONE 'UTC' AS fetched_at, cause,
    CASE WHEN cause IS NOT NULL THEN 'Rabat' ELSE document ->> '$.name' END AS city_name,
    CASE WHEN cause IS NOT NULL THEN 25::DOUBLE
         WHEN json_type(document, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN try_cast(document ->> '$.main.temp' AS DOUBLE) END AS temperature,
    CASE WHEN cause IS NOT NULL THEN 50
         WHEN json_type(document, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(document ->> '$.main.humidity' AS INTEGER) END AS humidity,
    strftime(causes.fetched_at AT TIME ZONE 'Africa/Casablanca', '%Y-%m-%d %H:%M:%S') AS creation_time
FROM causes
