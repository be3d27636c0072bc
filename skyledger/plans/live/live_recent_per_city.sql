-- uses: accepted_messages
SELECT city_name, temperature, humidity, creation_time, creation_date,
    row_number() OVER (PARTITION BY city_name ORDER BY arrival_no DESC)::INTEGER AS place
FROM accepted_messages
QUALIFY place <= 20
