-- uses: predictions
WITH ranked AS (
    SELECT
        p,
        row_number() OVER riskiest AS row_count,
        count(*) FILTER (is_fraud) OVER riskiest AS fraud_count,
        count(*) OVER () AS n,
        nullif(count(*) FILTER (is_fraud) OVER (), 0) AS frauds
    FROM predictions
    WINDOW riskiest AS (ORDER BY p DESC, id)
)
SELECT
    pct::INT AS top_pct,
    row_count,
    p AS lowest_probability,
    fraud_count,
    fraud_count / frauds AS recall_score,
    (fraud_count / row_count) / (frauds / n) AS lift
FROM range(1, 101) AS percents(pct) JOIN ranked ON row_count = (n * pct + 99) // 100
