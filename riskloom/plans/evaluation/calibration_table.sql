-- uses: predictions
SELECT
    bin::INT AS bin_no,
    count(id) AS row_count,
    count(id) FILTER (is_fraud) AS fraud_count,
    avg(p) AS mean_probability,
    avg(class_label) AS fraud_share,
    avg((p - class_label) ** 2) AS brier_score
FROM range(10) AS bins(bin) LEFT JOIN predictions ON least(trunc(p * 10), 9) = bin
GROUP BY bin
