-- uses: decoded_messages
-- The messages that name a city, with time and date as live views show them.
SELECT * REPLACE (
    coalesce(creation_time, '') AS creation_time,
    coalesce(nullif(creation_date, ''), left(creation_time, 10), '') AS creation_date
)
FROM decoded_messages
WHERE city_name <> ''
