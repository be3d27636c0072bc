-- uses: file_lines
SELECT * EXCLUDE (width, usable) FROM file_lines WHERE usable
