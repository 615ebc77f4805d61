-- uses: predictions
WITH ranked AS (
    SELECT
        is_fraud,
        p,
        detected_at::DATE AS detected_day,
        rank() OVER (PARTITION BY detected_day ORDER BY p)
            + (count(*) OVER (PARTITION BY detected_day, p) - 1) / 2 AS mid_rank
    FROM predictions
    WHERE detected_at IS NOT NULL
)
SELECT
    detected_day,
    count(*) AS row_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (p >= 0.70) AS flagged_count,
    count(*) FILTER (is_fraud AND p >= 0.70) / greatest(flagged_count, 1) AS precision_score,
    count(*) FILTER (is_fraud AND p >= 0.70) / greatest(fraud_count, 1) AS recall_score,
    (avg(mid_rank) FILTER (is_fraud) - (fraud_count + 1) / 2) / nullif(row_count - fraud_count, 0)
        AS auc
FROM ranked
GROUP BY detected_day
