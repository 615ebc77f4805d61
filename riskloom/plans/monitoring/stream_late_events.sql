-- uses: decoded_events
SELECT
    msg_partition,
    msg_offset,
    transaction_id,
    event_at,
    max(event_at) OVER earlier AS high_mark,
    (epoch_us(high_mark) - epoch_us(event_at)) / 1e6 AS seconds_behind
FROM decoded_events
WINDOW earlier AS (
    PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY seconds_behind > 600
