-- uses: home_cities
-- The named stored readings with their canonical name under the default rules.
SELECT *, coalesce(
    (SELECT arg_min(home_name, slot) FROM home_cities WHERE regexp_matches(lower(city_name), pattern)),
    nullif(regexp_replace(city_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
    'Unknown'
) AS canonical_name
FROM stored_readings
WHERE city_name IS NOT NULL
