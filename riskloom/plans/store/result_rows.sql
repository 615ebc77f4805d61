-- The rows of both result tables; a column that a table lacks is null.
SELECT 'stored_transactions' AS table_name, * FROM stored_transactions
UNION ALL BY NAME
SELECT 'fraud_alerts' AS table_name, * FROM fraud_alerts
