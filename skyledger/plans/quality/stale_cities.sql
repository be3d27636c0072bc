-- uses: timed_readings, canonical_readings
WITH heard AS (
    SELECT canonical_name, max(event_time) AS last_time
    FROM timed_readings JOIN (SELECT DISTINCT city_name, canonical_name FROM canonical_readings) USING (city_name)
    WHERE event_time <= '2024-04-15'
    GROUP BY canonical_name
), polled AS (
    SELECT city_id, coalesce(
        (SELECT arg_min(home_name, slot) FROM home_cities WHERE regexp_matches(lower(city_query), pattern)),
        nullif(regexp_replace(city_query, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
        'Unknown'
    ) AS canonical_name
    FROM poll_cities
    WHERE city_query IS NOT NULL
)
SELECT city_id, canonical_name, last_time, date_diff('second', last_time, TIMESTAMP '2024-04-15') AS silent_seconds
FROM polled LEFT JOIN heard USING (canonical_name)
WHERE last_time IS NULL OR last_time < '2024-04-14'
