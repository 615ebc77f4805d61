SELECT
    detected_at::DATE AS detected_day,
    alert_level,
    count(*) AS alert_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
    count(*) FILTER (class_label = 1) AS fraud_count,
    avg(class_label) FILTER (class_label IN (0, 1)) AS precision_score
FROM fraud_alerts
WHERE detected_at IS NOT NULL
GROUP BY 1, 2
