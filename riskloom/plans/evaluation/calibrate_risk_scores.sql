-- The isotonic fit at a score is the greatest, over lower ends, of the least, over upper ends,
-- fraud share of a range of scores around it.
WITH scores AS (
    SELECT risk_score, count(*) AS row_count, count(*) FILTER (class_label = 1) AS fraud_count
    FROM stored_transactions
    WHERE class_label IN (0, 1) AND risk_score BETWEEN 0 AND 100
    GROUP BY risk_score
),
ranges AS (
    SELECT
        a.risk_score AS low,
        b.risk_score AS high,
        sum(b.fraud_count) OVER upwards / sum(b.row_count) OVER upwards AS share
    FROM scores a JOIN scores b ON a.risk_score <= b.risk_score
    WINDOW upwards AS (PARTITION BY a.risk_score ORDER BY b.risk_score)
),
least_shares AS (
    SELECT high AS risk_score, min(share) OVER (PARTITION BY low ORDER BY high DESC) AS share
    FROM ranges
)
SELECT risk_score, row_count, fraud_count, max(share) AS calibrated_probability
FROM scores JOIN least_shares USING (risk_score)
GROUP BY ALL
