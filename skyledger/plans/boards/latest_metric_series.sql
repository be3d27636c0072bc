WITH latest AS (
    SELECT * FROM stored_readings
    WHERE city_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city_name
        ORDER BY creation_time DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST
    ) = 1
)
SELECT city_name, 'Temperature' AS metric, temperature AS metric_value FROM latest
UNION ALL SELECT city_name, 'Humidity', humidity FROM latest
