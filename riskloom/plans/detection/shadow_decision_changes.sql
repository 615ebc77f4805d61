-- uses: decided_events
WITH sent AS (
    SELECT DISTINCT ON (transaction_id, event_time)
        transaction_id, event_time, status AS new_status, class_label, amount
    FROM decided_events
    WHERE age = 1
    ORDER BY msg_time, msg_partition, msg_offset
),
stored AS (
    SELECT DISTINCT ON (transaction_id, event_time)
        transaction_id,
        event_time,
        if(status IN ('APPROVED', 'REJECTED'), status, 'OTHER') AS old_status
    FROM stored_transactions
    ORDER BY id DESC
)
SELECT
    old_status,
    new_status,
    count(*) AS payment_count,
    count(*) FILTER (class_label = 1) AS fraud_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM sent JOIN stored USING (transaction_id, event_time)
GROUP BY ALL
