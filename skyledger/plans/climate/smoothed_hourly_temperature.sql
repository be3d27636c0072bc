-- uses: plausible_readings
WITH RECURSIVE hours AS MATERIALIZED (
    SELECT city_name, date_trunc('hour', event_time) AS hour_start, avg(temperature) AS mean_temperature,
        row_number() OVER (PARTITION BY city_name ORDER BY hour_start) AS position
    FROM plausible_readings
    GROUP BY city_name, hour_start
), smoothed AS (
    SELECT *, mean_temperature AS smoothed_temperature FROM hours WHERE position = 1
    UNION ALL
    SELECT hours.*, hours.mean_temperature + (smoothed_temperature - hours.mean_temperature)
        * pow(0.5, date_diff('hour', smoothed.hour_start, hours.hour_start) / 6)
    FROM smoothed JOIN hours ON hours.city_name = smoothed.city_name AND hours.position = smoothed.position + 1
)
SELECT * EXCLUDE (position) FROM smoothed
