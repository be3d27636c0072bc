-- uses: timed_readings
SELECT * FROM timed_readings WHERE isfinite(temperature)
