SELECT
    customer_id,
    count(*) AS transaction_count,
    count(*) FILTER (status = 'REJECTED') AS rejected_count,
    count(DISTINCT device_id) AS device_count,
    count(DISTINCT merchant_id) AS merchant_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
    max(risk_score) AS max_risk,
    max(detected_at) AS last_detected_at,
    first(status ORDER BY detected_at DESC NULLS LAST, id DESC) AS last_status,
    (SELECT count(*) FROM fraud_alerts a WHERE a.customer_id = t.customer_id) AS alert_count
FROM stored_transactions t
WHERE customer_id IS NOT NULL
GROUP BY customer_id
