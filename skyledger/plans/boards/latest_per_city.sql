SELECT dense_rank() OVER (ORDER BY city_name) AS place, *
FROM stored_readings
WHERE city_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_name
    ORDER BY creation_time DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST,
        creation_date DESC NULLS LAST
) = 1
