-- uses: judged_fetches
WITH ordered AS (
    SELECT *, count(*) FILTER (cause IS NULL) OVER city AS successes, row_number() OVER city AS position,
        lead(fetched_at) OVER city AS next_at
    FROM judged_fetches
    WHERE city_id IS NOT NULL
    WINDOW city AS (PARTITION BY city_id ORDER BY fetched_at, fetch_id)
)
SELECT city_id, arg_min(fetch_id, position) AS first_fetch_id, count(*) AS failures, min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at, arg_max_null(next_at, position) AS recovered_at
FROM ordered
WHERE cause IS NOT NULL
GROUP BY city_id, successes
HAVING count(*) >= 3
