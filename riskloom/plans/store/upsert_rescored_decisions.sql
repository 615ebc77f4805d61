-- uses: decided_events
WITH stored AS (
    SELECT DISTINCT ON (transaction_id)
        transaction_id, customer_id, amount, fraud_probability, risk_score, status
    FROM stored_transactions
    WHERE transaction_id IS NOT NULL
    ORDER BY id DESC
),
sent AS (
    SELECT DISTINCT ON (transaction_id)
        transaction_id, customer_id, amount, fraud_probability, risk_score, status
    FROM decided_events
    WHERE age = 1 AND transaction_id IS NOT NULL
    ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
)
SELECT *, 'KEPT' AS merge_action FROM stored ANTI JOIN sent USING (transaction_id)
UNION ALL
SELECT *, 'UPDATED' FROM sent SEMI JOIN stored USING (transaction_id)
UNION ALL
SELECT *, 'INSERTED' FROM sent ANTI JOIN stored USING (transaction_id)
