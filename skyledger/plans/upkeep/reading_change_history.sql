-- uses: timed_readings
WITH ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY city_name ORDER BY event_time, temperature NULLS FIRST, humidity NULLS FIRST
    ) AS position
    FROM timed_readings
), islands AS (
    SELECT *, position - row_number() OVER (PARTITION BY city_name, temperature, humidity ORDER BY position) AS island
    FROM ordered
), versions AS (
    SELECT city_name, temperature, humidity, count(*) AS polls, min(event_time) AS valid_from, min(position) AS start
    FROM islands
    GROUP BY city_name, temperature, humidity, island
)
SELECT city_name, row_number() OVER city AS version_no, temperature, humidity, polls, valid_from,
    lead(valid_from) OVER city AS valid_to
FROM versions
WINDOW city AS (PARTITION BY city_name ORDER BY start)
