-- The non-blank lines of all archive files as typed rows, with their number of fields and their file's usability.
WITH lines AS (
    SELECT file_name,
        unnest(regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}|\r$', '', 'g'), '\r?\n')) AS line
    FROM archive_files
), split AS (
    SELECT file_name, [
        nullif(CASE WHEN starts_with(field, '"')
                    THEN regexp_replace(regexp_extract(field, '^"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g')
                    ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"?|[^,]*)', 1)
    ] AS fields
    FROM lines
    WHERE regexp_matches(line, '[^\x00-\x20]')
)
SELECT file_name, fields[1] AS city_name,
    CASE WHEN NOT contains(fields[2], '_') THEN try_cast(fields[2] AS DOUBLE) END AS temperature,
    CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS INTEGER) END AS humidity,
    fields[4] AS creation_time, fields[5] AS creation_date, len(fields)::INTEGER AS width,
    file_name GLOB 'part-*.csv' AND max(len(fields)) OVER (PARTITION BY file_name) >= 5 AS usable
FROM split
