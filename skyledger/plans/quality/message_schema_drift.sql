-- uses: decoded_messages
WITH objects AS (
    SELECT msg_time, msg_time::DATE AS utc_date, arrival_no, count(*) OVER (PARTITION BY msg_time::DATE) AS total,
        try(decode(payload)) AS document
    FROM decoded_messages
    WHERE kind = 'OBJECT'
), members AS (
    SELECT msg_time, utc_date, total, member.key AS field_name, CASE member.type
        WHEN 'VARCHAR' THEN 'text' WHEN 'ARRAY' THEN 'list' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN IF(regexp_full_match(member.value::VARCHAR, '-?[0-9]+'), 'integer', 'decimal')
        ELSE lower(member.type) END AS value_type
    FROM objects, json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY arrival_no, member.key ORDER BY member.id DESC) = 1
)
SELECT utc_date, field_name, value_type, count(*) AS messages, count(*) / total AS share,
    min(min(msg_time)) OVER (PARTITION BY field_name, value_type) AS first_seen,
    CASE WHEN field_name IN ('CityName', 'CreationTime') THEN value_type IN ('text', 'null')
         WHEN field_name = 'Temperature' THEN value_type IN ('integer', 'decimal', 'null')
         ELSE field_name = 'Humidity' AND value_type IN ('integer', 'null') END AS expected
FROM members
GROUP BY utc_date, field_name, value_type, total
