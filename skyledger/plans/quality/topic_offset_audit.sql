SELECT partition_no, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (absent > 0) AS gaps, sum(absent)::BIGINT AS missing_offsets, max(absent) AS largest_gap
FROM (
    SELECT *,
        coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) - 1, 0) AS absent
    FROM topic_messages
)
GROUP BY partition_no
