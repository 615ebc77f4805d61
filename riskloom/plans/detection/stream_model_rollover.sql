-- uses: decided_events
SELECT msg_partition, msg_offset, transaction_id, model_version, fraud_probability, status
FROM decided_events
WHERE age = CASE
    WHEN msg_time >= TIMESTAMP '2025-05-22 12:00:00' THEN 1
    ELSE (SELECT least(count(*), 2) FROM model_bundles)
END
