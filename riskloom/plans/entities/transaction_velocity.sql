-- uses: timed_transactions
SELECT
    id,
    if(customer_id IS NULL, NULL, count(*) OVER customer_hour) AS customer_count_1h,
    if(customer_id IS NULL, NULL, count(*) OVER customer_day) AS customer_count_24h,
    if(customer_id IS NULL, NULL, max(amount) FILTER (isfinite(amount)) OVER customer_day)
        AS customer_max_amount_24h,
    if(merchant_id IS NULL, NULL, count(*) OVER merchant_day) AS merchant_count_24h,
    if(merchant_id IS NULL, NULL, count(*) FILTER (status = 'REJECTED') OVER merchant_day)
        AS merchant_rejected_24h
FROM timed_transactions
WHERE event_at IS NOT NULL
WINDOW
    customer_hour AS (
        PARTITION BY customer_id ORDER BY event_at
        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ),
    customer_day AS (
        PARTITION BY customer_id ORDER BY event_at
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ),
    merchant_day AS (
        PARTITION BY merchant_id ORDER BY event_at
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
