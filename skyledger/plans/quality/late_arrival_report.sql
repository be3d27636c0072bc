-- uses: accepted_messages
WITH lags AS (
    SELECT city_name, arrival_no,
        date_diff('second', event_time, max(event_time) OVER (PARTITION BY city_name ORDER BY arrival_no)) AS behind
    FROM accepted_messages
    WHERE event_time IS NOT NULL
)
SELECT city_name, count(*) AS messages, count(*) FILTER (behind > 0) AS late_messages, max(behind) AS max_lag_seconds,
    arg_max(behind, arrival_no) > 0 AS live_is_outdated
FROM lags
GROUP BY city_name
