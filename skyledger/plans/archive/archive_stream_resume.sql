-- uses: archived_messages
SELECT city_name, count(*) AS row_count, sum(humidity)::BIGINT AS humidity_sum, max(creation_time) AS newest_time
FROM archived_messages
GROUP BY city_name
