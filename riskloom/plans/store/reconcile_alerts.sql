-- uses: result_rows
SELECT
    transaction_id,
    event_time,
    count(*) FILTER (status = 'REJECTED') AS rejected_rows,
    count(*) FILTER (table_name = 'stored_transactions') - rejected_rows AS other_rows,
    count(*) FILTER (table_name = 'fraud_alerts') AS alert_rows,
    CASE
        WHEN alert_rows = 0 THEN 'NO_ALERT'
        WHEN rejected_rows + other_rows = 0 THEN 'NO_TRANSACTION'
        WHEN rejected_rows = 0 THEN 'NOT_REJECTED'
        ELSE 'COUNT_DIFFERS'
    END AS finding
FROM result_rows
GROUP BY 1, 2
HAVING rejected_rows <> alert_rows
