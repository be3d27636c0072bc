-- uses: accepted_messages
SELECT city_name, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity
FROM accepted_messages
WHERE event_time IS NOT NULL AND temperature BETWEEN -90 AND 60
GROUP BY city_name, hour_start
