-- uses: watched_messages
SELECT slot, home_name AS city_name, creation_date, creation_time, humidity, temperature
FROM watched_messages
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY watched_messages.city_name DESC, arrival_no DESC) = 1
