SELECT *, count(*) OVER same_second AS copies,
    count(DISTINCT (temperature, humidity)) OVER same_second > 1 AS conflicting
FROM stored_readings
WHERE city_name IS NOT NULL AND creation_time IS NOT NULL
WINDOW same_second AS (PARTITION BY city_name, creation_time)
QUALIFY row_number() OVER (
    same_second ORDER BY temperature DESC NULLS LAST, humidity DESC NULLS LAST, creation_date DESC NULLS LAST
) = 1
