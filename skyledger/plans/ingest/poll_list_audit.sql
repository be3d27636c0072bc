-- uses: judged_fetches, home_cities
WITH counts AS (
    SELECT city_id, count(*) AS fetches, count(cause) AS failures FROM judged_fetches GROUP BY city_id
), answers AS (
    SELECT city_id, regexp_replace(city_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS answer
    FROM judged_fetches
    WHERE cause IS NULL
), named AS (
    SELECT city_id, coalesce(
        (SELECT arg_min(home_name, slot) FROM home_cities WHERE regexp_matches(lower(answer), pattern)), answer
    ) AS answered_as
    FROM answers
    WHERE answer <> ''
), usual AS (
    SELECT city_id, answered_as FROM named GROUP BY city_id, answered_as
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, answered_as DESC) = 1
), entries AS (
    SELECT city_id, city_query, coalesce(fetches, 0) AS fetches, coalesce(failures, 0) AS failures, answered_as
    FROM poll_cities LEFT JOIN counts USING (city_id) LEFT JOIN usual USING (city_id)
), compared AS (
    SELECT *, (
        SELECT min(other.city_id) FROM entries AS other
        WHERE other.answered_as = entries.answered_as AND other.city_id < entries.city_id
            AND 2 * other.failures <= other.fetches AND 2 * entries.failures <= entries.fetches
    ) AS duplicate_of
    FROM entries
)
SELECT city_id, city_query, fetches, failures, answered_as,
    CASE WHEN fetches = 0 THEN 'never_fetched' WHEN 2 * failures > fetches THEN 'failing'
         WHEN duplicate_of IS NOT NULL THEN 'duplicate' ELSE 'ok' END AS verdict,
    duplicate_of
FROM compared
