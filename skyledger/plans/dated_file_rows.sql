-- uses: file_lines
-- The rows of usable files with local_date, which is null unless creation_time is valid.
SELECT *, CASE WHEN strftime(try_strptime(creation_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = creation_time
                AND creation_time BETWEEN '0001' AND '9999-99'
               THEN try_strptime(creation_time, '%Y-%m-%d %H:%M:%S')::DATE END AS local_date
FROM file_lines
WHERE usable
