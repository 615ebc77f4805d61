SELECT
    a.id AS alert_id, t.id, t.account_id, t.amount, t.status,
    (epoch_us(t.detected_at) - epoch_us(a.detected_at)) / 1e6 AS seconds_after
FROM fraud_alerts a
JOIN stored_transactions t
    ON t.account_id = a.account_id
    AND t.detected_at > a.detected_at
    AND t.detected_at <= a.detected_at + INTERVAL 10 MINUTE
