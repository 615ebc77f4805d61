WITH marked AS (
    SELECT
        *,
        msg_offset - lag(msg_offset) OVER offsets - 1 AS gap,
        row_number() OVER copies AS nth
    FROM txn_messages
    WINDOW
        offsets AS (PARTITION BY msg_partition ORDER BY msg_offset),
        copies AS (PARTITION BY msg_partition, msg_key, msg_value ORDER BY msg_offset)
)
SELECT
    msg_partition,
    count(*) AS message_count,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count,
    coalesce(max(gap), 0) AS largest_gap,
    count(*) FILTER (nth > 1 AND msg_key IS NOT NULL AND msg_value IS NOT NULL) AS resent_count,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM marked
GROUP BY msg_partition
