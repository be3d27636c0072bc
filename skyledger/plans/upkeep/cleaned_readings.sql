-- uses: utc_readings, canonical_readings
WITH forms AS (
    SELECT canonical_name, first(canonical_name) OVER commonest_first AS city
    FROM canonical_readings
    WHERE regexp_matches(city_name, '[^\pZ\t-\r\x85]')
    GROUP BY canonical_name
    WINDOW commonest_first AS (PARTITION BY lower(canonical_name) ORDER BY count(*) DESC, canonical_name)
), quartiles AS (
    SELECT quantile_cont(floor(epoch(event_time) / 86400), 0.25) AS low,
        quantile_cont(floor(epoch(event_time) / 86400), 0.75) AS high, greatest(3 * (high - low), 30) AS margin
    FROM dated_readings
), repaired AS (
    SELECT DISTINCT city, utc_time, time_status,
        CASE WHEN temperature BETWEEN -90 AND 60 THEN temperature
             WHEN temperature - 273.15 BETWEEN -90 AND 60 THEN temperature - 273.15 END AS celsius,
        CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS percentage
    FROM utc_readings
    JOIN (SELECT DISTINCT city_name, canonical_name FROM canonical_readings) USING (city_name)
    JOIN forms USING (canonical_name)
    WHERE utc_time IS NOT NULL AND regexp_matches(city_name, '[^\pZ\t-\r\x85]')
        AND (city_name = 'Rabat' AND temperature = 25 AND humidity = 50) IS NOT TRUE
)
SELECT city AS city_name, utc_time,
    IF(floor(epoch(utc_time) / 86400) BETWEEN low - margin AND high + margin, time_status, 'stray') AS time_status,
    avg(celsius) AS temperature, avg(percentage) AS humidity, count(*) AS readings
FROM repaired, quartiles
WHERE celsius IS NOT NULL OR percentage IS NOT NULL
GROUP BY ALL
