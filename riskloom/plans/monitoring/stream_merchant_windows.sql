-- uses: timely_events
SELECT
    merchant_id,
    time_bucket(INTERVAL 5 MINUTE, event_at) - back * INTERVAL 5 MINUTE AS window_start,
    count(*) AS event_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
    max(amount) FILTER (isfinite(amount)) AS max_amount
FROM timely_events, range(2) AS windows(back)
WHERE merchant_id IS NOT NULL
GROUP BY 1, 2
