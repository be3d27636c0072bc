-- uses: decoded_messages
-- Each message's archive row. Its event_time is that of the archived, trimmed text.
WITH trimmed AS (
    SELECT nullif(regexp_replace(city_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS city_name,
        temperature, humidity,
        nullif(regexp_replace(creation_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS creation_time,
        strftime(event_time, '%Y-%m-%dT%H:%M:%S.000Z') AS creation_date
    FROM decoded_messages
)
SELECT *, CASE WHEN strftime(try_strptime(creation_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = creation_time
                AND creation_time BETWEEN '0001' AND '9999-99'
               THEN try_strptime(creation_time, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM trimmed
