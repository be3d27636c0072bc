-- uses: judged_fetches
WITH RECURSIVE links AS (
    SELECT DISTINCT lower(regexp_replace(city_query, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS asked,
        lower(regexp_replace(city_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS answered
    FROM judged_fetches
    WHERE cause IS NULL AND asked <> '' AND answered <> ''
), edges AS (
    SELECT asked AS here, answered AS there FROM links UNION SELECT answered, asked FROM links
), reach AS (
    SELECT here AS alias_name, here AS reached FROM edges
    UNION
    SELECT alias_name, there FROM reach JOIN edges ON here = reached
)
SELECT alias_name, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY alias_name
