-- uses: decoded_messages
SELECT partition_no, msg_offset, CASE
    WHEN kind IS NULL THEN 'undecodable'
    WHEN kind <> 'OBJECT' THEN 'not_object'
    WHEN coalesce(city_name, '') = '' THEN 'no_city'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN (temperature BETWEEN -90 AND 60) IS NOT TRUE THEN 'bad_temperature'
    WHEN (humidity BETWEEN 0 AND 100) IS NOT TRUE THEN 'bad_humidity'
END AS reason
FROM decoded_messages
WHERE reason IS NOT NULL
