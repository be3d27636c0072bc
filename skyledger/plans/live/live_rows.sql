-- uses: accepted_messages
SELECT partition_no, msg_offset, city_name, temperature, humidity, creation_time, creation_date, received_at
FROM accepted_messages
