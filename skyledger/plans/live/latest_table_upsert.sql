-- uses: timed_readings, accepted_messages
WITH offered AS (
    SELECT city_name, temperature, humidity, creation_time, true AS is_stored FROM timed_readings WHERE city_name <> ''
    UNION ALL
    SELECT city_name, temperature, humidity, creation_time, false FROM accepted_messages WHERE event_time IS NOT NULL
)
SELECT * EXCLUDE (is_stored),
    CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER city THEN 'updated' ELSE 'inserted' END AS outcome
FROM offered
WINDOW city AS (PARTITION BY city_name)
QUALIFY row_number() OVER (
    city ORDER BY creation_time DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST, is_stored DESC
) = 1
