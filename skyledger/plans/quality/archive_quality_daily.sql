-- uses: dated_readings
SELECT event_time::DATE AS local_date, count(*) AS row_count,
    count(*) FILTER (
        city_name IS NULL AND temperature IS NULL AND humidity IS NULL AND creation_time IS NULL
        AND creation_date IS NULL
    ) AS all_null_rows,
    count(*) FILTER (coalesce(city_name, '') = '') AS nameless_rows,
    count(*) - count(temperature) AS missing_temperatures,
    count(*) - count(humidity) AS missing_humidities,
    count(*) FILTER (temperature NOT BETWEEN -90 AND 60) AS implausible_temperatures,
    count(*) FILTER (humidity NOT BETWEEN 0 AND 100) AS implausible_humidities,
    count(*) - count(DISTINCT (city_name, temperature, humidity, creation_time, creation_date)) AS surplus_copies
FROM dated_readings
GROUP BY local_date
