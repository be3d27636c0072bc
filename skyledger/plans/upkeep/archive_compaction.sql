-- uses: dated_file_rows
SELECT local_date, count(*) AS row_count, count(DISTINCT file_name) AS source_files,
    count(DISTINCT city_name) AS cities, sum(humidity)::BIGINT AS humidity_sum
FROM dated_file_rows
GROUP BY local_date
