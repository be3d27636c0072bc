-- uses: plausible_readings
SELECT DISTINCT ON (city_name, event_time) city_name, event_time, count(*) OVER last_day AS readings,
    min(temperature) OVER last_day AS min_temperature, max(temperature) OVER last_day AS max_temperature,
    avg(temperature) OVER last_day AS mean_temperature
FROM plausible_readings
WINDOW last_day AS (PARTITION BY city_name ORDER BY event_time RANGE INTERVAL 86399 SECOND PRECEDING)
