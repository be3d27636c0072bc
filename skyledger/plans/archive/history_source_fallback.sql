-- uses: newest_stored, last_named_files
SELECT 'table' AS scenario, 'table' AS origin, count(*) AS row_count, 5 AS column_count,
    max(creation_time) AS newest_time
FROM newest_stored
UNION ALL SELECT 'empty_table', 'table', 0, 5, NULL
UNION ALL SELECT 'missing_table', 'files', count(*), 5, max(creation_time) FROM last_named_files
UNION ALL SELECT 'table_not_preferred', 'files', count(*), 5, max(creation_time) FROM last_named_files
UNION ALL SELECT 'nothing', 'files', 0, 5, NULL
