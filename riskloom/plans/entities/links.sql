-- Each customer with each device they have paid from.
SELECT DISTINCT customer_id, device_id
FROM stored_transactions
WHERE customer_id IS NOT NULL AND device_id IS NOT NULL
