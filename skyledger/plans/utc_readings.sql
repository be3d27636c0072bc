-- uses: dated_readings
-- Every stored reading with its UTC instant.
-- Since 1913 this clock has shown UTC or an hour more, so both candidates are tried.
WITH tried AS (
    SELECT *, timezone('Africa/Casablanca', timezone('UTC', event_time - INTERVAL 1 HOUR)) = event_time AS fits_ahead,
        timezone('Africa/Casablanca', timezone('UTC', event_time)) = event_time AS fits_utc
    FROM dated_readings
)
SELECT city_name, temperature, humidity, creation_time,
    CASE WHEN fits_ahead THEN event_time - INTERVAL 1 HOUR WHEN fits_utc THEN event_time END AS utc_time,
    CASE WHEN event_time IS NULL THEN 'invalid' WHEN fits_ahead AND fits_utc THEN 'ambiguous'
         WHEN fits_ahead OR fits_utc THEN 'ok' ELSE 'skipped' END AS time_status
FROM tried
