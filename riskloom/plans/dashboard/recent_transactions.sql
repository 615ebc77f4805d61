-- uses: repaired_rows
SELECT
    row_no,
    transaction_id,
    format('${:,.2f}', amount) AS amount_text,
    transaction_type,
    format('{:.2f}%', probability * 100) AS probability_text,
    risk_score,
    status,
    time_str
FROM repaired_rows
WHERE table_name = 'stored_transactions' AND row_no <= 12
