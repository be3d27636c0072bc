-- DuckDB's levenshtein counts bytes, so each pair is first rewritten with one byte for each distinct character.
WITH known AS (
    SELECT city_name, count(*) AS row_count,
        regexp_extract_all(lower(regexp_replace(city_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '(?s).') AS b
    FROM stored_readings
    WHERE city_name IS NOT NULL
    GROUP BY city_name
), wanted AS (
    SELECT DISTINCT city_name AS watched_name,
        regexp_extract_all(lower(regexp_replace(city_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '(?s).') AS a
    FROM watchlists ANTI JOIN known USING (city_name)
    WHERE city_name IS NOT NULL
), pairs AS (
    SELECT *, list_distinct(a || b) AS alphabet FROM wanted JOIN known ON len(b) BETWEEN len(a) - 2 AND len(a) + 2
), closest AS (
    SELECT watched_name, city_name AS suggestion, levenshtein(
        coalesce(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a], ''), ''),
        coalesce(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b], ''), '')
    )::INTEGER AS edit_distance
    FROM pairs
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY watched_name ORDER BY edit_distance, row_count DESC, city_name) = 1
)
SELECT watched_name, suggestion, edit_distance FROM wanted LEFT JOIN closest USING (watched_name)
