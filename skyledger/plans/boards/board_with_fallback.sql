-- uses: board_from_topic, board_from_archive
SELECT 'warming_up' AS moment, 'stored' AS origin, * FROM board_from_archive
UNION ALL SELECT 'running', 'live', * FROM board_from_topic
UNION ALL SELECT 'running', 'stored', * FROM board_from_archive WHERE NOT EXISTS (FROM board_from_topic)
