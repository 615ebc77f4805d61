-- uses: decoded_events
SELECT
    msg_partition, msg_offset, msg_time, transaction_id, amount,
    if(msg_time <= (SELECT max(detected_at) FROM stored_transactions), 'MISSED', 'BACKLOG')
        AS finding
FROM decoded_events e
ANTI JOIN stored_transactions t
    ON e.transaction_id IS NOT DISTINCT FROM t.transaction_id
    AND e.event_time IS NOT DISTINCT FROM t.event_time
WHERE is_complete
