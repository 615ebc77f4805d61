-- uses: decided_events
SELECT
    (SELECT coalesce(max(id), 0) FROM stored_transactions) + row_number() OVER arrival AS id,
    CASE WHEN status = 'REJECTED' THEN
        (SELECT coalesce(max(id), 0) FROM fraud_alerts)
        + count(*) FILTER (status = 'REJECTED') OVER arrival
    END AS alert_id,
    transaction_id, amount, fraud_probability, risk_score, status,
    TIMESTAMP '2025-05-24 00:00:00' AS detected_at
FROM decided_events
WHERE age = 1
  AND coalesce(msg_time > (SELECT max(t.detected_at) FROM stored_transactions t), true)
WINDOW arrival AS (ORDER BY msg_time, msg_partition, msg_offset)
