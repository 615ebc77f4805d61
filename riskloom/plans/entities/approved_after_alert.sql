SELECT DISTINCT ON (t.id)
    t.id, t.customer_id, t.amount, t.class_label, a.id AS alert_id, a.alert_level,
    (epoch_us(t.detected_at) - epoch_us(a.detected_at)) / 1e6 AS seconds_after
FROM stored_transactions t
JOIN fraud_alerts a
    ON a.customer_id = t.customer_id
    AND a.detected_at < t.detected_at
    AND a.detected_at >= t.detected_at - INTERVAL 24 HOUR
WHERE t.status = 'APPROVED'
ORDER BY a.detected_at DESC, a.id DESC
