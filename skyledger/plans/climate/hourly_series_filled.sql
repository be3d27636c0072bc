-- uses: finite_readings
SELECT city_name, date_trunc('hour', event_time) + to_hours(hours_on) AS grid_time, temperature, humidity,
    date_diff('second', event_time, grid_time)::INTEGER AS age_seconds
FROM (SELECT *, unnest(range(7)) AS hours_on FROM finite_readings)
WHERE age_seconds BETWEEN 0 AND 21599
QUALIFY row_number() OVER (
    PARTITION BY city_name, grid_time ORDER BY event_time DESC, temperature DESC, humidity DESC NULLS LAST
) = 1
