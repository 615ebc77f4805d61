-- uses: decided_history
SELECT
    row_id, fraud_probability, risk_score, status, alert_level,
    (fraud_probability > 0.5)::INT AS predicted_label
FROM decided_history
WHERE age = 1
