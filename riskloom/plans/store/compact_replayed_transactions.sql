SELECT
    id, transaction_id, event_time, amount, status, detected_at,
    detected_at::DATE AS detected_day,
    count(*) OVER payment AS copy_count
FROM stored_transactions
WINDOW payment AS (PARTITION BY transaction_id, event_time, if(transaction_id IS NULL, id, NULL))
QUALIFY row_number() OVER (payment ORDER BY detected_at NULLS LAST, id) = 1
