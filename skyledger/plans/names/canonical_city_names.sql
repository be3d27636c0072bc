WITH spellings AS (
    SELECT city_name AS raw_name, count(*) AS row_count,
        regexp_replace(coalesce(city_name, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped
    FROM stored_readings
    GROUP BY city_name
)
SELECT raw_name, coalesce(canonical_name, nullif(stripped, ''), 'Unknown') AS canonical_name, rule_no, row_count
FROM spellings LEFT JOIN name_rules
    ON name_rules.canonical_name IS NOT NULL AND CASE match_kind
        WHEN 'equals' THEN lower(stripped) = match_text
        WHEN 'contains' THEN contains(lower(stripped), match_text)
    END
QUALIFY row_number() OVER (PARTITION BY raw_name ORDER BY rule_no) = 1
