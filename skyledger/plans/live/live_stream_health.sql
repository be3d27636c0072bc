-- uses: decoded_messages, watched_messages
SELECT CASE WHEN EXISTS (FROM watched_messages) THEN 'live' ELSE 'warming_up' END AS feed_state,
    count(*) AS messages_sent,
    count(*) FILTER (city_name <> '') AS messages_seen,
    count(*) FILTER (kind IS NULL) AS undecodable,
    count(*) FILTER (kind <> 'OBJECT') AS not_objects,
    count(*) FILTER (kind = 'OBJECT' AND coalesce(city_name, '') = '') AS nameless,
    arg_max(received_at, arrival_no) FILTER (city_name <> '') AS last_event_local,
    NULL::VARCHAR AS consumer_error
FROM decoded_messages
