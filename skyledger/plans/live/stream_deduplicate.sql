-- uses: accepted_messages
SELECT DISTINCT city_name, temperature, humidity, creation_time FROM accepted_messages WHERE event_time IS NOT NULL
