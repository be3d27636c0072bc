-- uses: judged_fetches
SELECT row_number() OVER (ORDER BY fetched_at, fetch_id) AS message_no, fetch_id, city_query,
    city_name, temperature, humidity, creation_time
FROM judged_fetches
