SELECT
    grouping(detected_day, transaction_type, channel)::INT AS rolled_up,
    detected_day,
    transaction_type,
    channel,
    count(*) AS transaction_count,
    count(*) FILTER (status = 'REJECTED') AS rejected_count,
    rejected_count / transaction_count * 100 AS fraud_rate,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
    coalesce(avg(risk_score), 0) AS avg_risk
FROM (SELECT *, detected_at::DATE AS detected_day FROM stored_transactions)
GROUP BY CUBE (detected_day, transaction_type, channel)
HAVING count(*) > 0
