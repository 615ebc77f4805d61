-- uses: risk_bands
WITH scores AS (
    SELECT detected_at::DATE AS day, risk_score, count(*) AS n
    FROM stored_transactions
    WHERE detected_at IS NOT NULL AND risk_score IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT
        detected_day,
        coalesce(sum(n) FILTER (day = detected_day), 0) AS own,
        coalesce(sum(n) FILTER (detected_day - day BETWEEN 1 AND 7), 0) AS baseline
    FROM (FROM (SELECT DISTINCT day AS detected_day FROM scores), risk_bands)
    LEFT JOIN scores ON risk_score >= low AND risk_score < high
    GROUP BY detected_day, risk_order
),
shares AS (
    SELECT
        *,
        (own + 1) / (sum(own) OVER (PARTITION BY detected_day) + 6) AS a,
        (baseline + 1) / (sum(baseline) OVER (PARTITION BY detected_day) + 6) AS b
    FROM cells
)
SELECT
    detected_day,
    sum(own)::BIGINT AS row_count,
    sum(baseline)::BIGINT AS baseline_count,
    if(baseline_count > 0, sum((a - b) * ln(a / b)), NULL) AS psi
FROM shares
GROUP BY detected_day
