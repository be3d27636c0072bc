-- uses: finite_readings
SELECT city_name, hour(event_time)::INTEGER AS hour_of_day, count(*) AS readings,
    quantile_cont(temperature, 0.1) AS p10_temperature, quantile_cont(temperature, 0.5) AS median_temperature,
    quantile_cont(temperature, 0.9) AS p90_temperature, quantile_cont(humidity::DOUBLE, 0.5) AS median_humidity
FROM finite_readings
GROUP BY city_name, hour_of_day
