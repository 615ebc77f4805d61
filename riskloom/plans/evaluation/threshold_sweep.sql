-- uses: predictions
SELECT
    pct::INT AS threshold_pct,
    count(*) FILTER (is_fraud AND p >= pct / 100) AS tp,
    count(*) FILTER (NOT is_fraud AND p >= pct / 100) AS fp,
    count(*) FILTER (is_fraud AND p < pct / 100) AS fn,
    count(*) FILTER (NOT is_fraud AND p < pct / 100) AS tn,
    coalesce(sum(money) FILTER (is_fraud AND p >= pct / 100), 0) AS caught_amount,
    coalesce(sum(money) FILTER (is_fraud AND p < pct / 100), 0) AS missed_amount,
    coalesce(sum(money) FILTER (NOT is_fraud AND p >= pct / 100), 0) AS blocked_amount
FROM range(101) AS thresholds(pct)
LEFT JOIN (SELECT is_fraud, p, if(isfinite(amount), amount, NULL) AS money FROM predictions) ON true
GROUP BY pct
