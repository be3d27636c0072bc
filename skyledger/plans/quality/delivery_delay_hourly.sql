-- uses: accepted_messages
-- The local clock shows UTC or an hour more. A time counts if exactly one of the two fits.
WITH tried AS (
    SELECT *, timezone('Africa/Casablanca', timezone('UTC', event_time - INTERVAL 1 HOUR)) = event_time AS fits_ahead,
        timezone('Africa/Casablanca', timezone('UTC', event_time)) = event_time AS fits_utc
    FROM accepted_messages
), delays AS (
    SELECT date_trunc('hour', msg_time) AS hour_start,
        epoch(date_trunc('second', msg_time)) - epoch(event_time) + 3600 * fits_ahead::INTEGER AS delay
    FROM tried
    WHERE fits_ahead <> fits_utc
)
SELECT hour_start, count(*) AS messages, quantile_cont(delay, 0.5) AS median_seconds,
    quantile_cont(delay, 0.95) AS p95_seconds, quantile_cont(delay, 0.99) AS p99_seconds
FROM delays
GROUP BY hour_start
