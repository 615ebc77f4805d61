WITH candidates AS (
    SELECT DISTINCT ON (transaction_id, event_time)
        *, detected_at::DATE AS detected_day, amount * fraud_probability AS expected_loss
    FROM fraud_alerts
    WHERE detected_at IS NOT NULL AND isfinite(amount) AND fraud_probability BETWEEN 0 AND 1
    ORDER BY id
)
SELECT
    detected_day,
    row_number() OVER (PARTITION BY detected_day ORDER BY expected_loss DESC, id)::INT AS rank_no,
    id AS alert_id,
    transaction_id,
    alert_level,
    expected_loss
FROM candidates
QUALIFY rank_no <= 10
