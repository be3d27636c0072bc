-- The 500 newest stored readings with their place.
SELECT row_number() OVER (
    ORDER BY creation_time DESC NULLS LAST, city_name DESC NULLS LAST, temperature DESC NULLS LAST,
        humidity DESC NULLS LAST, creation_date DESC NULLS LAST
)::INTEGER AS place, *
FROM stored_readings
QUALIFY place <= 500
