-- uses: predictions, roc_pr_curve
WITH chosen AS (
    SELECT coalesce(first(threshold ORDER BY 2 * tp / (tp + fp + n) DESC, threshold DESC), 0.70)
        AS t
    FROM roc_pr_curve, (SELECT count(*) AS n FROM predictions WHERE is_fraud)
    WHERE n > 0
)
SELECT
    t AS threshold,
    count(*) FILTER (is_fraud AND p >= t) AS tp,
    count(*) FILTER (NOT is_fraud AND p >= t) AS fp,
    count(*) FILTER (is_fraud AND p < t) AS fn,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    2 * count(*) FILTER (is_fraud AND p >= 0.70)
        / greatest(count(*) FILTER (p >= 0.70) + tp + fn, 1) AS default_f1
FROM chosen LEFT JOIN predictions ON true
GROUP BY t
