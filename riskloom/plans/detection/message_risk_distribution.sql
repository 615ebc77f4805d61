-- uses: risk_bands, decided_events
SELECT risk_order, risk_level, count(risk_score) AS transaction_count
FROM risk_bands
LEFT JOIN (FROM decided_events WHERE age = 1) ON risk_score >= low AND risk_score < high
GROUP BY ALL
