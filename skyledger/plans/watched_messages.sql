-- uses: accepted_messages, home_cities
SELECT * FROM accepted_messages JOIN home_cities ON regexp_matches(lower(city_name), pattern)
QUALIFY slot = min(slot) OVER (PARTITION BY city_name)
