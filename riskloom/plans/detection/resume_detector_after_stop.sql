-- uses: decided_events
SELECT
    msg_partition, msg_offset, transaction_id, customer_id, account_id, device_id, elapsed_s,
    amount, class_label, fraud_probability, risk_score, alert_level, reason, event_time,
    count(*) OVER () AS stored_rows
FROM decided_events
WHERE age = 1
QUALIFY status = 'REJECTED'
