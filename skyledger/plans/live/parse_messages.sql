-- uses: decoded_messages
SELECT partition_no, msg_offset, msg_time, city_name, temperature, humidity, creation_time, event_time
FROM decoded_messages
