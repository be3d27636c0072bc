-- uses: plausible_readings
SELECT city_name, count(*) AS observed_days, avg(daily_mean) AS mean_temperature,
    regr_slope(daily_mean, local_date - DATE '2024-01-01') AS degrees_per_day
FROM (SELECT city_name, local_date, avg(temperature) AS daily_mean FROM plausible_readings GROUP BY ALL)
GROUP BY city_name
HAVING observed_days >= 7
