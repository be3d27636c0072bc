-- uses: newest_stored
SELECT * FROM newest_stored
