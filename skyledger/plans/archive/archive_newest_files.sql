-- uses: file_lines
SELECT * EXCLUDE (width, usable)
FROM file_lines
WHERE usable AND file_name IN (
    SELECT file_name FROM archive_files WHERE file_name GLOB 'part-*.csv'
    ORDER BY modified_at DESC, file_name DESC LIMIT 300
)
