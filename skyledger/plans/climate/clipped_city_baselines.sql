WITH RECURSIVE passes AS (
    SELECT city_name, count(*) AS total, list(temperature) AS kept
    FROM stored_readings
    WHERE city_name IS NOT NULL AND isfinite(temperature)
    GROUP BY city_name
    UNION ALL
    SELECT city_name, total, [value FOR value IN kept IF abs(value - mean) <= 3 * stddev + 1e-9] AS still_kept
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS stddev FROM passes)
    WHERE greatest(list_max(kept) - mean, mean - list_min(kept)) > 3 * stddev + 1e-9
)
SELECT city_name, len(kept) AS kept_rows, total - len(kept) AS discarded_rows, list_avg(kept) AS mean_temperature,
    list_stddev_pop(kept) AS stddev_temperature
FROM passes
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY len(kept)) = 1
