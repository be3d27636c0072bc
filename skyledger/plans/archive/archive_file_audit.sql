-- uses: file_lines
WITH shapes AS (
    SELECT file_name, count(*) AS line_count, min(width) AS min_fields, max(width) AS max_fields
    FROM file_lines
    GROUP BY file_name
), judged AS (
    SELECT *, CASE WHEN NOT (file_name GLOB 'part-*.csv') THEN 'foreign' WHEN line_count IS NULL THEN 'empty'
                   WHEN max_fields < 5 THEN 'narrow' ELSE 'usable' END AS verdict
    FROM archive_files LEFT JOIN shapes USING (file_name)
)
SELECT file_name, verdict, strlen(file_text) AS size_bytes, coalesce(line_count, 0) AS line_count,
    min_fields, max_fields,
    CASE WHEN verdict = 'usable'
         THEN nullif(min(file_name) OVER (PARTITION BY verdict, file_text), file_name) END AS copy_of
FROM judged
