-- uses: accepted_messages
-- A stretch ends with a cool reading, and holds an alert if one of its readings is hot.
WITH stretches AS (
    SELECT *, count(*) FILTER (temperature <= 30) OVER (
        PARTITION BY city_name ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stretch_no
    FROM accepted_messages
    WHERE temperature BETWEEN -90 AND 60
)
SELECT city_name, arg_min(partition_no, arrival_no) FILTER (temperature >= 35) AS partition_no,
    arg_min(msg_offset, arrival_no) FILTER (temperature >= 35) AS msg_offset,
    min(msg_time) FILTER (temperature >= 35) AS raised_at, min(msg_time) FILTER (temperature <= 30) AS cleared_at,
    max(temperature) AS peak_temperature
FROM stretches
GROUP BY city_name, stretch_no
HAVING max(temperature) >= 35
