-- uses: dated_readings
-- The stored readings with a name and a valid time.
SELECT *, event_time::DATE AS local_date FROM dated_readings WHERE city_name IS NOT NULL AND event_time IS NOT NULL
