WITH marked AS (
    SELECT
        *,
        coalesce(detected_at > lag(detected_at) OVER customer + INTERVAL 30 MINUTE, true) AS opens
    FROM fraud_alerts
    WHERE customer_id IS NOT NULL AND detected_at IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id ORDER BY detected_at)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY detected_at) AS case_no
    FROM marked
)
SELECT
    customer_id,
    case_no::INT AS case_no,
    min(detected_at) AS opened_at,
    max(detected_at) AS closed_at,
    count(*) AS alert_count,
    count(DISTINCT transaction_id) AS transaction_count,
    count(DISTINCT device_id) AS device_count,
    max(risk_score) AS max_risk,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM numbered
GROUP BY 1, 2
