-- uses: timed_readings, dated_file_rows
SELECT city_name, local_date, count(*) AS readings, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM (
    SELECT city_name, local_date, temperature FROM timed_readings
    UNION ALL SELECT city_name, local_date, temperature FROM dated_file_rows
)
WHERE city_name IS NOT NULL AND local_date IS NOT NULL AND isfinite(temperature)
GROUP BY city_name, local_date
