-- uses: judged_fetches
SELECT fetch_id, city_query, fetched_at, cause,
    (SELECT count(*) FROM judged_fetches WHERE cause IS NULL) AS published_messages
FROM judged_fetches
WHERE cause IS NOT NULL
