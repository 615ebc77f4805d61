SELECT
    device_id,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT account_id) AS account_count,
    count(DISTINCT customer_id) FILTER (customer_id IN (SELECT a.customer_id FROM fraud_alerts a))
        AS alerted_customers,
    count(*) AS transaction_count,
    count(*) FILTER (status = 'REJECTED') AS rejected_count,
    min(detected_at) AS first_seen,
    max(detected_at) AS last_seen
FROM stored_transactions
WHERE device_id IS NOT NULL
GROUP BY device_id
HAVING customer_count >= 2
