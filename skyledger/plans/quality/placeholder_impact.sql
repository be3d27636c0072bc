-- uses: plausible_readings
SELECT local_date, count(*) AS readings, count(*) FILTER (temperature = 25 AND humidity = 50) AS placeholders,
    avg(temperature) AS mean_all,
    avg(temperature) FILTER ((temperature = 25 AND humidity = 50) IS NOT TRUE) AS mean_real
FROM plausible_readings
WHERE city_name = 'Rabat'
GROUP BY local_date
