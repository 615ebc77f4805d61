-- uses: risk_bands
SELECT risk_order, risk_level, count(id) AS transaction_count
FROM risk_bands LEFT JOIN stored_transactions ON risk_score >= low AND risk_score < high
GROUP BY ALL
