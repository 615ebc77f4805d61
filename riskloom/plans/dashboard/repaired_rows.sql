-- Both result tables after repair; row_no counts from the newest row as stored.
-- uses: result_rows
SELECT
    table_name, id, transaction_id, transaction_type, alert_level,
    row_number() OVER newest_first::INT AS row_no,
    coalesce(r.detected_at, TIMESTAMP '2025-05-24 00:00:00') AS detected_at,
    strftime(coalesce(r.detected_at, TIMESTAMP '2025-05-24 00:00:00'), '%H:%M:%S') AS time_str,
    if(NOT isnan(r.amount), r.amount, 0) AS amount,
    if(NOT isnan(r.fraud_probability), r.fraud_probability, 0) AS probability,
    coalesce(r.risk_score, 0) AS risk_score,
    CASE table_name
        WHEN 'fraud_alerts' THEN if(probability >= 0.70, 'REJECTED', 'APPROVED')
        ELSE coalesce(upper(r.status), 'NONE')
    END AS status
FROM result_rows r
WINDOW newest_first AS (PARTITION BY table_name ORDER BY r.detected_at DESC NULLS FIRST, id DESC)
