-- uses: judged_fetches
SELECT fetch_id, city_name, temperature, humidity, creation_time, cause IS NOT NULL AS is_placeholder
FROM judged_fetches
