-- uses: canonical_readings
SELECT canonical_name, city_name AS raw_name, temperature, humidity, creation_time,
    count(DISTINCT city_name) OVER (PARTITION BY canonical_name) AS spellings
FROM canonical_readings
QUALIFY row_number() OVER (
    PARTITION BY canonical_name
    ORDER BY creation_time DESC NULLS LAST, city_name DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST
) = 1
