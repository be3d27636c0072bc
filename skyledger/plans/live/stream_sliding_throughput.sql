-- uses: decoded_messages
SELECT time_bucket(INTERVAL 15 MINUTE, msg_time) - to_minutes(minutes_back) AS window_start, count(*) AS messages,
    count(*) FILTER (city_name <> '') AS accepted,
    count(*) FILTER (city_name = 'Rabat' AND temperature = 25 AND humidity = 50) AS placeholders,
    sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM decoded_messages)
GROUP BY window_start
