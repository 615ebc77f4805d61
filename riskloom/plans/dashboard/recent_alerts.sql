-- uses: repaired_rows
SELECT
    row_no,
    transaction_id,
    format('${:,.2f}', amount) AS amount_text,
    format('{:.2f}%', probability * 100) AS probability_text,
    risk_score,
    alert_level AS severity,
    time_str
FROM repaired_rows
WHERE table_name = 'fraud_alerts' AND row_no <= 12
