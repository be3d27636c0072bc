-- uses: good_bodies
WITH donors AS (
    SELECT * FROM good_bodies WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND temperature BETWEEN -90 AND 60
), failures AS (
    SELECT fetch_id, city_id, fetched_at FROM judged_fetches WHERE cause IS NOT NULL
), placed AS (
    SELECT failures.*, latitude, longitude
    FROM failures JOIN donors ON donors.city_id = failures.city_id AND donors.fetched_at <= failures.fetched_at
    QUALIFY row_number() OVER (PARTITION BY failures.fetch_id ORDER BY donors.fetched_at DESC, donors.fetch_id DESC) = 1
), nearest AS (
    SELECT placed.fetch_id, donors.fetch_id AS donor_fetch_id, city_name AS donor_name, temperature, humidity,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(donors.latitude - placed.latitude) / 2) ** 2 + cos(radians(placed.latitude))
            * cos(radians(donors.latitude)) * sin(radians(donors.longitude - placed.longitude) / 2) ** 2
        ))) AS distance_km
    FROM placed JOIN donors ON donors.fetched_at BETWEEN placed.fetched_at - INTERVAL 1 HOUR AND placed.fetched_at
    QUALIFY row_number() OVER (
        PARTITION BY placed.fetch_id ORDER BY round(distance_km * 1000), donors.fetched_at DESC, donors.fetch_id DESC
    ) = 1
)
SELECT fetch_id, city_id, donor_fetch_id, donor_name, temperature, humidity, distance_km
FROM failures LEFT JOIN nearest USING (fetch_id)
