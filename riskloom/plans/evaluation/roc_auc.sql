-- The ROC area follows from the frauds' mid-ranks (Mann and Whitney).
-- uses: predictions
WITH ranked AS (
    SELECT
        is_fraud,
        rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2 AS mid_rank,
        avg(class_label) OVER (ORDER BY p DESC) AS fraud_share
    FROM predictions
)
SELECT
    count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (NOT is_fraud) AS legit_count,
    (avg(mid_rank) FILTER (is_fraud) - (fraud_count + 1) / 2) / nullif(legit_count, 0) AS auc,
    if(legit_count > 0, avg(fraud_share) FILTER (is_fraud), NULL) AS average_precision
FROM ranked
