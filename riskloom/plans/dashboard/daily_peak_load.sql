WITH dated AS (
    SELECT
        *,
        detected_at::DATE AS detected_day,
        count(*) OVER (PARTITION BY detected_at) AS batch_size
    FROM stored_transactions
    WHERE detected_at IS NOT NULL
),
days AS (
    SELECT
        detected_day,
        count(*) AS transaction_count,
        count(DISTINCT detected_at) AS batch_count,
        max(batch_size) AS largest_batch
    FROM dated
    GROUP BY 1
),
peaks AS (
    SELECT
        detected_day,
        time_bucket(INTERVAL 30 SECOND, detected_at) AS peak_bucket,
        count(*) AS peak_count,
        coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS peak_volume
    FROM dated
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY detected_day ORDER BY peak_count DESC, peak_bucket) = 1
)
SELECT * FROM days JOIN peaks USING (detected_day)
