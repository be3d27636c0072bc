-- Every message with its payload's JSON type as kind, null if undecodable, and the typed fields of an object.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(try(decode(payload))) THEN try(decode(payload)) END AS document FROM topic_messages
), fields AS (
    SELECT msg_time AT TIME ZONE 'UTC' AS msg_time, partition_no, msg_offset, payload,
        strftime(msg_time AT TIME ZONE 'Africa/Casablanca', '%Y-%m-%d %H:%M:%S') AS received_at,
        row_number() OVER (ORDER BY documents.msg_time, partition_no, msg_offset) AS arrival_no,
        json_type(document) AS kind,
        document ->> '$.CityName' AS city_name,
        CASE WHEN json_type(document, '$.Temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN try_cast(document ->> '$.Temperature' AS DOUBLE) END AS temperature,
        CASE WHEN json_type(document, '$.Humidity') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(document ->> '$.Humidity' AS INTEGER) END AS humidity,
        document ->> '$.CreationTime' AS creation_time,
        document ->> '$.CreationDate' AS creation_date
    FROM documents
)
SELECT *, CASE WHEN strftime(try_strptime(creation_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = creation_time
                AND creation_time BETWEEN '0001' AND '9999-99'
               THEN try_strptime(creation_time, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM fields
