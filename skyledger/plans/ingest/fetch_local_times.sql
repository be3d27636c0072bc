WITH zones AS (
    SELECT city_id, display_zone FROM poll_cities WHERE display_zone IN (SELECT name FROM pg_timezone_names())
), stamped AS (
    SELECT fetch_id, fetched_at, coalesce(display_zone, 'Africa/Casablanca') AS zone_name
    FROM api_responses LEFT JOIN zones USING (city_id)
)
SELECT fetch_id, zone_name, strftime(timezone(zone_name, fetched_at), '%Y-%m-%d %H:%M:%S') AS local_time,
    date_diff('minute', timezone('UTC', fetched_at), timezone(zone_name, fetched_at))::INTEGER AS utc_offset_minutes
FROM stamped
