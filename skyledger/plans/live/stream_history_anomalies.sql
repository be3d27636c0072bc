-- uses: accepted_messages, plausible_readings
WITH baselines AS (
    SELECT city_name, hour(event_time) AS hour_of_day, avg(temperature) AS baseline_mean,
        stddev_samp(temperature) AS baseline_stddev
    FROM plausible_readings
    GROUP BY city_name, hour_of_day
    HAVING count(*) >= 10 AND baseline_stddev > 0.001
)
SELECT partition_no, msg_offset, city_name, creation_time, temperature, baseline_mean, baseline_stddev
FROM (SELECT *, hour(event_time) AS hour_of_day FROM accepted_messages) JOIN baselines USING (city_name, hour_of_day)
WHERE isfinite(temperature) AND abs(temperature - baseline_mean) > 3 * baseline_stddev
