-- uses: predictions
SELECT DISTINCT
    p AS threshold,
    count(*) FILTER (is_fraud) OVER (ORDER BY p DESC) AS tp,
    count(*) FILTER (NOT is_fraud) OVER (ORDER BY p DESC) AS fp,
    tp / nullif(count(*) FILTER (is_fraud) OVER (), 0) AS tpr,
    fp / nullif(count(*) FILTER (NOT is_fraud) OVER (), 0) AS fpr,
    tp / (tp + fp) AS precision_score
FROM predictions
