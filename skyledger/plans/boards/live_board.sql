-- uses: board_from_topic
SELECT * FROM board_from_topic
