-- uses: result_rows
WITH valid AS (
    SELECT
        *,
        try_cast(trunc(fraud_probability * 100) AS INT) AS score,
        fraud_probability >= 0.70 AS is_high
    FROM result_rows
    WHERE fraud_probability BETWEEN 0 AND 1
),
checks(table_name, id, column_name, stored_value, expected_value) AS (
    SELECT table_name, id, 'risk_score', risk_score::VARCHAR, score::VARCHAR FROM valid
    UNION ALL
    SELECT table_name, id, 'reason', reason, if(is_high, 'HIGH_FRAUD_PROBABILITY', 'LOW_RISK')
    FROM valid
    UNION ALL
    SELECT table_name, id, 'status', status, if(is_high, 'REJECTED', 'APPROVED')
    FROM valid
    WHERE table_name = 'stored_transactions'
    UNION ALL
    SELECT
        table_name, id, 'alert_level', alert_level,
        CASE
            WHEN score >= 90 THEN 'CRITICAL'
            WHEN score >= 80 THEN 'HIGH'
            WHEN score >= 70 THEN 'MEDIUM'
            ELSE 'LOW'
        END
    FROM valid
    WHERE table_name = 'fraud_alerts'
)
SELECT * FROM checks WHERE stored_value IS DISTINCT FROM expected_value
UNION ALL
SELECT table_name, id, 'fraud_probability', NULL, NULL
FROM result_rows ANTI JOIN valid USING (table_name, id)
