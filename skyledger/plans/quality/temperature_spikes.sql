-- uses: finite_readings
SELECT city_name, event_time, temperature, lag(temperature) OVER city AS previous_temperature,
    lead(temperature) OVER city AS next_temperature
FROM (SELECT DISTINCT city_name, event_time, temperature FROM finite_readings)
WINDOW city AS (PARTITION BY city_name ORDER BY event_time, temperature)
QUALIFY lag(event_time) OVER city >= event_time - INTERVAL 6 HOUR
    AND lead(event_time) OVER city <= event_time + INTERVAL 6 HOUR
    AND (round(temperature - previous_temperature, 2) >= 10 AND round(temperature - next_temperature, 2) >= 10
         OR round(previous_temperature - temperature, 2) >= 10 AND round(next_temperature - temperature, 2) >= 10)
