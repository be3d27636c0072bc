-- uses: file_lines
-- The rows of the 300 part files with the greatest names.
SELECT * FROM file_lines
WHERE usable AND file_name IN (
    SELECT file_name FROM archive_files WHERE file_name GLOB 'part-*.csv' ORDER BY file_name DESC LIMIT 300
)
