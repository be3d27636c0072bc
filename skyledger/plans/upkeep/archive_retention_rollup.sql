-- uses: dated_readings
WITH tiered AS (
    SELECT city_name, event_time::DATE AS local_date, CASE WHEN isfinite(temperature) THEN temperature END AS finite,
        CASE WHEN city_name IS NOT NULL AND event_time < '2024-04-01' THEN 'summary' ELSE 'raw' END AS tier
    FROM dated_readings
)
SELECT city_name, tier, CASE WHEN tier = 'raw' THEN count(*) ELSE count(DISTINCT local_date) END AS kept_rows,
    count(*) AS readings, min(finite) AS min_temperature, max(finite) AS max_temperature,
    avg(finite) AS mean_temperature
FROM tiered
GROUP BY city_name, tier
