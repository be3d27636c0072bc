-- uses: plausible_readings
WITH peaks AS (
    SELECT * FROM plausible_readings
    QUALIFY row_number() OVER (PARTITION BY city_name, local_date ORDER BY temperature DESC, event_time) = 1
)
SELECT local_date, row_number() OVER (PARTITION BY local_date ORDER BY temperature DESC, city_name)::INTEGER AS place,
    city_name, temperature AS max_temperature, event_time AS peak_time
FROM peaks
QUALIFY place <= 10
