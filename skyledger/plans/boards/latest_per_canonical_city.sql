-- uses: newest_per_canonical_name
SELECT * FROM newest_per_canonical_name
