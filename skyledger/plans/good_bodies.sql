-- uses: judged_fetches
-- The fetches that did not fail, with their body and position. A JSON number is the only JSON text that casts.
SELECT judged_fetches.*, body, try_cast((body -> '$.coord.lat')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((body -> '$.coord.lon')::VARCHAR AS DOUBLE) AS longitude
FROM judged_fetches
JOIN (SELECT fetch_id, CASE WHEN json_valid(body) THEN body END AS body FROM api_responses) USING (fetch_id)
WHERE cause IS NULL
