-- uses: plausible_readings
WITH grains AS (
    SELECT 'day' AS grain, city_name, local_date AS period_start, temperature, humidity FROM plausible_readings
    UNION ALL
    SELECT 'month', city_name, date_trunc('month', local_date)::DATE, temperature, humidity FROM plausible_readings
    UNION ALL SELECT 'city', city_name, NULL, temperature, humidity FROM plausible_readings
    UNION ALL SELECT 'all', NULL, NULL, temperature, humidity FROM plausible_readings
)
SELECT grain, city_name, period_start, count(*) AS readings, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
    avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS mean_humidity
FROM grains
GROUP BY grain, city_name, period_start
