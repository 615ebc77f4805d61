-- uses: decoded_events
SELECT
    customer_id,
    count(*) AS event_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
    min(event_at) AS first_event_at,
    max(event_at) AS last_event_at,
    last(transaction_id ORDER BY event_at, msg_partition, msg_offset) AS last_transaction_id,
    last(device_id ORDER BY event_at, msg_partition, msg_offset) AS last_device_id
FROM decoded_events
WHERE customer_id IS NOT NULL AND event_at IS NOT NULL
GROUP BY customer_id
