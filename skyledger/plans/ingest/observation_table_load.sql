-- uses: good_bodies
WITH timed AS (
    SELECT *, CASE WHEN json_type(body, '$.dt') LIKE '%BIGINT' THEN try_cast(body ->> '$.dt' AS BIGINT) END AS dt
    FROM good_bodies
    WHERE json_type(body, '$.name') = 'VARCHAR' AND city_name <> ''
)
SELECT city_name, make_timestamp(dt * 1000000) AS observed_at, latitude, longitude, temperature, humidity,
    CASE WHEN json_type(body, '$.main.pressure') LIKE '%BIGINT'
         THEN try_cast(body ->> '$.main.pressure' AS INTEGER) END AS pressure,
    try_cast((body -> '$.wind.speed')::VARCHAR AS DOUBLE) AS wind_speed,
    CASE WHEN json_type(body, '$.weather[0].main') = 'VARCHAR' THEN body ->> '$.weather[0].main' END AS conditions,
    count(*) OVER observation AS fetches, min(fetched_at) OVER observation AS first_fetched_at
FROM timed
WHERE dt BETWEEN 0 AND 253402300799
WINDOW observation AS (PARTITION BY city_name, dt)
QUALIFY row_number() OVER (PARTITION BY city_name, dt ORDER BY fetched_at DESC, fetch_id DESC) = 1
