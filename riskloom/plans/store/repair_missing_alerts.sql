WITH lost AS (
    SELECT DISTINCT ON (transaction_id, event_time) *
    FROM stored_transactions t
    ANTI JOIN fraud_alerts a
        ON t.transaction_id IS NOT DISTINCT FROM a.transaction_id
        AND t.event_time IS NOT DISTINCT FROM a.event_time
    WHERE status = 'REJECTED'
    ORDER BY id
)
SELECT
    (SELECT coalesce(max(a.id), 0) FROM fraud_alerts a)
        + row_number() OVER (ORDER BY lost.id) AS id,
    transaction_id, customer_id, account_id, device_id, elapsed_s, amount, class_label,
    fraud_probability, risk_score,
    CASE
        WHEN risk_score >= 90 THEN 'CRITICAL'
        WHEN risk_score >= 80 THEN 'HIGH'
        WHEN risk_score >= 70 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS alert_level,
    reason, event_time, detected_at
FROM lost
