-- uses: timed_readings
WITH steps AS (
    SELECT city_name, event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY city_name ORDER BY event_time) AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (SELECT DISTINCT city_name, event_time FROM timed_readings)
), usual AS (
    SELECT city_name, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_step_seconds
    FROM steps
    WHERE gap_seconds IS NOT NULL
    GROUP BY city_name
)
SELECT * FROM steps JOIN usual USING (city_name) WHERE gap_seconds > greatest(3600, 3 * usual_step_seconds)
