-- uses: canonical_readings
SELECT canonical_name AS city_name, temperature, humidity, creation_time, creation_date
FROM canonical_readings
WHERE canonical_name IN (SELECT city_name FROM watchlists)
