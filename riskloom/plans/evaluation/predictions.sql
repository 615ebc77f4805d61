-- The stored transactions that have both a true label and a valid probability.
SELECT *, fraud_probability AS p, class_label = 1 AS is_fraud
FROM stored_transactions
WHERE class_label IN (0, 1) AND fraud_probability BETWEEN 0 AND 1
