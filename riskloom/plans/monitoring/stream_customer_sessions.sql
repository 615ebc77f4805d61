-- uses: timely_events
WITH marked AS (
    SELECT *, coalesce(event_at > lag(event_at) OVER customer + INTERVAL 5 MINUTE, true) AS opens
    FROM timely_events
    WHERE customer_id IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id ORDER BY event_at)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_at) AS session_no
    FROM marked
)
SELECT
    customer_id,
    min(event_at) AS session_start,
    max(event_at) AS session_end,
    count(*) AS event_count,
    count(DISTINCT device_id) AS device_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM numbered
GROUP BY customer_id, session_no
