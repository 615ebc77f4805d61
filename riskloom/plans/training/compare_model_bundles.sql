-- The ROC area follows from the frauds' mid-ranks (Mann and Whitney).
-- uses: decided_history, bundles
WITH ranked AS (
    SELECT
        model_version, class_label, status,
        rank() OVER (PARTITION BY model_version ORDER BY fraud_probability)
            + (count(*) OVER (PARTITION BY model_version, fraud_probability) - 1) / 2 AS mid_rank
    FROM decided_history
    WHERE is_usable
),
sizes AS (SELECT model_version, count(*) AS tree_count FROM model_trees GROUP BY ALL)
SELECT
    model_version,
    tree_count,
    threshold,
    count(*) FILTER (class_label = 1 AND status = 'REJECTED') AS tp,
    count(*) FILTER (class_label = 0 AND status = 'REJECTED') AS fp,
    count(*) FILTER (class_label = 1 AND status = 'APPROVED') AS fn,
    count(*) FILTER (class_label = 0 AND status = 'APPROVED') AS tn,
    (avg(mid_rank) FILTER (class_label = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS auc
FROM bundles JOIN sizes USING (model_version) LEFT JOIN ranked USING (model_version)
GROUP BY 1, 2, 3
