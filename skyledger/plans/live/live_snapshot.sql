-- uses: accepted_messages
WITH latest AS (
    SELECT * FROM accepted_messages QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY city_name)
)
SELECT 'latest' AS section, row_number() OVER (ORDER BY city_name) AS place, city_name, temperature, humidity,
    creation_time, creation_date, received_at, NULL::BIGINT AS messages_seen
FROM latest
UNION ALL
SELECT 'recent', row_number() OVER (ORDER BY arrival_no DESC) AS place, city_name, temperature, humidity,
    creation_time, creation_date, received_at, NULL
FROM accepted_messages
QUALIFY place <= 200
UNION ALL
SELECT 'status', 1, NULL, NULL, NULL, NULL, NULL, arg_max(received_at, arrival_no), count(*) FROM accepted_messages
