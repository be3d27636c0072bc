-- uses: archived_messages, dated_readings
WITH delivered AS (
    SELECT city_name, event_time, temperature, humidity FROM archived_messages WHERE event_time IS NOT NULL
), archived AS (
    SELECT city_name, event_time, temperature, humidity FROM dated_readings WHERE event_time IS NOT NULL
), sides AS (
    SELECT event_time, 'topic' AS side FROM delivered
    UNION ALL SELECT event_time, 'stored' FROM archived
    UNION ALL SELECT event_time, 'both' FROM (FROM delivered INTERSECT ALL FROM archived)
)
SELECT event_time::DATE AS local_date, count(*) FILTER (side = 'topic') AS topic_rows,
    count(*) FILTER (side = 'stored') AS stored_rows, count(*) FILTER (side = 'both') AS matched_rows,
    topic_rows - matched_rows AS topic_only, stored_rows - matched_rows AS stored_only
FROM sides
GROUP BY local_date
