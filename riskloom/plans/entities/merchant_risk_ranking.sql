WITH merchants AS (
    SELECT
        merchant_id,
        count(*) AS transaction_count,
        count(*) FILTER (status = 'REJECTED') AS rejected_count,
        count(DISTINCT customer_id) AS customer_count,
        median(amount) FILTER (isfinite(amount)) AS median_amount
    FROM stored_transactions
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id
),
totals AS (SELECT sum(transaction_count) AS n, sum(rejected_count) AS rejected FROM merchants)
SELECT
    merchants.*,
    transaction_count * rejected / n AS expected_rejections,
    row_number() OVER (ORDER BY rejected_count * n - transaction_count * rejected DESC, merchant_id)
        AS rank_no
FROM merchants, totals
