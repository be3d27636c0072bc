-- uses: accepted_messages
SELECT city_name, temperature, humidity, creation_time, creation_date, count(*) OVER city AS messages_seen
FROM accepted_messages
WHERE msg_time >= '2024-04-16'
WINDOW city AS (PARTITION BY city_name)
QUALIFY arrival_no = max(arrival_no) OVER city
