WITH statuses AS (SELECT status, count(*) AS n FROM stored_transactions GROUP BY status)
SELECT
    coalesce(sum(n), 0)::BIGINT AS total_transactions,
    coalesce(max(n) FILTER (status = 'APPROVED'), 0) AS approved_count,
    coalesce(max(n) FILTER (status = 'REJECTED'), 0) AS rejected_count,
    (SELECT count(*) FROM fraud_alerts) AS fraud_alert_count,
    rejected_count / greatest(total_transactions, 1) * 100 AS fraud_rate,
    coalesce((SELECT avg(risk_score) FROM stored_transactions), 0) AS avg_risk
FROM statuses
