-- uses: plausible_readings
WITH hot_dates AS (
    SELECT city_name, local_date, max(temperature) AS peak,
        local_date - row_number() OVER (PARTITION BY city_name ORDER BY local_date)::INTEGER AS spell
    FROM plausible_readings
    GROUP BY city_name, local_date
    HAVING peak >= 35
)
SELECT city_name, min(local_date) AS first_date, max(local_date) AS last_date, count(*)::INTEGER AS hot_days,
    max(peak) AS peak_temperature
FROM hot_dates
GROUP BY city_name, spell
HAVING hot_days >= 3
