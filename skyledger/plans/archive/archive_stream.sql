-- uses: archived_messages
SELECT * EXCLUDE (event_time) FROM archived_messages
