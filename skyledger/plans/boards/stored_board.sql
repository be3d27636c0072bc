-- uses: board_from_archive
SELECT * FROM board_from_archive
