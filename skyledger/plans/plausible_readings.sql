-- uses: timed_readings
SELECT * FROM timed_readings WHERE temperature BETWEEN -90 AND 60
