-- uses: newest_stored, home_cities
WITH watched AS (
    SELECT * FROM newest_stored JOIN home_cities ON regexp_matches(lower(city_name), pattern)
    QUALIFY slot = min(slot) OVER (PARTITION BY city_name)
)
SELECT slot, home_name AS city_name, coalesce(nullif(creation_date, ''), left(creation_time, 10)) AS creation_date,
    creation_time, humidity, temperature
FROM watched
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY watched.city_name DESC, place) = 1
