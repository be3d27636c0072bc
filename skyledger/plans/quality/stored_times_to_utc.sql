-- uses: utc_readings
SELECT * FROM utc_readings
