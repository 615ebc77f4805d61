SELECT
    bucket_seconds,
    time_bucket(bucket_seconds * INTERVAL 1 SECOND, detected_at) AS time_bucket,
    count(*) AS transaction_count,
    sum(if(NOT isnan(amount), amount, 0)) AS transaction_volume
FROM stored_transactions, (VALUES (10), (30)) AS widths(bucket_seconds)
WHERE detected_at IS NOT NULL
GROUP BY 1, 2
