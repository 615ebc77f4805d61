-- uses: repaired_rows
SELECT
    table_name, id, detected_at, time_str, amount,
    probability AS fraud_probability,
    risk_score::DOUBLE AS risk_score,
    status
FROM repaired_rows
