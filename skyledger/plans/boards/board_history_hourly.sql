-- uses: watched_messages
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(msg_time)), max(msg_time), INTERVAL 1 HOUR)) AS as_of
    FROM decoded_messages
)
SELECT as_of, slot, home_name AS city_name, creation_time, humidity, temperature
FROM hours JOIN watched_messages ON msg_time <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, slot ORDER BY watched_messages.city_name DESC, arrival_no DESC) = 1
