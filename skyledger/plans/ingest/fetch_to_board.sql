-- uses: judged_fetches, home_cities
WITH archived AS (
    SELECT nullif(regexp_replace(city_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS raw_name,
        temperature, humidity, creation_time
    FROM judged_fetches
), newest AS (
    SELECT *, row_number() OVER (
        ORDER BY creation_time DESC, raw_name DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST
    ) AS place
    FROM archived
    QUALIFY place <= 500
), watched AS (
    SELECT * FROM newest JOIN home_cities ON regexp_matches(lower(raw_name), pattern)
    QUALIFY slot = min(slot) OVER (PARTITION BY raw_name)
)
SELECT slot, home_name AS city_name, replace(creation_time, ' ', 'T') || '.000Z' AS creation_date, creation_time,
    humidity, temperature, (SELECT count(*) FROM api_responses) AS archived_rows
FROM watched
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY raw_name DESC, place) = 1
