-- uses: newest_per_canonical_name
SELECT board_id, min(slot) AS slot, city_name, creation_time, humidity, temperature
FROM watchlists JOIN newest_per_canonical_name ON city_name = canonical_name
GROUP BY ALL
