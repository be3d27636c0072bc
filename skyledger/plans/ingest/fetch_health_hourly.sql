-- uses: judged_fetches
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
    count(*) FILTER (cause = 'no_answer') AS no_answers,
    count(*) FILTER (cause = 'client_error') AS client_errors,
    count(*) FILTER (cause = 'server_error') AS server_errors,
    count(*) FILTER (cause IN ('not_object', 'missing_key')) AS bad_bodies,
    count(cause) / count(*) AS failure_rate
FROM judged_fetches
GROUP BY hour_start
