-- uses: archived_messages
SELECT *, replace(creation_time, ' ', 'T') || '.000Z' AS creation_date
FROM (
    SELECT city_name, temperature, humidity, creation_time
    FROM archived_messages
    WHERE city_name IS NOT NULL AND event_time IS NOT NULL
    EXCEPT SELECT city_name, temperature, humidity, creation_time FROM stored_readings
)
