-- uses: accepted_messages
WITH paused AS (
    SELECT city_name, msg_time,
        msg_time > lag(msg_time) OVER (PARTITION BY city_name ORDER BY msg_time) + INTERVAL 4 HOUR AS after_pause
    FROM accepted_messages
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY city_name ORDER BY msg_time) AS session_no FROM paused
)
SELECT city_name, min(msg_time) AS first_seen, max(msg_time) AS last_seen, count(*) AS messages
FROM numbered
GROUP BY city_name, session_no
