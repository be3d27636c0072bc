-- uses: archived_messages
SELECT unnest(['csv', 'json', 'orc']) AS sink_format, count(*) AS row_count, count(temperature) AS temperature_rows,
    sum(humidity)::BIGINT AS humidity_sum, count(creation_date) AS dated_rows
FROM archived_messages
