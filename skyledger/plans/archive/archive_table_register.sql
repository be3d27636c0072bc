-- uses: file_lines
SELECT count(*) AS row_count, count(city_name) AS name_rows, count(temperature) AS temperature_rows,
    count(humidity) AS humidity_rows, count(creation_time) AS time_rows, count(creation_date) AS date_rows
FROM file_lines
WHERE left(file_name, 1) NOT IN ('.', '_')
