-- uses: finite_readings
SELECT DISTINCT city_name, event_time, temperature
FROM finite_readings
WINDOW city_day AS (PARTITION BY city_name, local_date)
QUALIFY 1 IN (
    row_number() OVER (city_day ORDER BY event_time, temperature),
    row_number() OVER (city_day ORDER BY event_time DESC, temperature DESC),
    row_number() OVER (city_day ORDER BY temperature, event_time),
    row_number() OVER (city_day ORDER BY temperature DESC, event_time)
)
