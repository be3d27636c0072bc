SELECT city_id,
    'https://api.weather.example/current?q='
        || replace(replace(replace(url_encode(city_query), '%20', '+'), '~', '%7E'), '%2A', '*')
        || '&units=metric' AS url
FROM poll_cities
WHERE city_query <> ''
