-- uses: timed_transactions
WITH days AS (
    SELECT
        detected_at::DATE AS detected_day,
        count(event_at) AS measured_count,
        count(*) - count(event_at) AS unreadable_count,
        count(*) FILTER (detected_at < event_at) AS negative_count,
        list_sort(list((epoch_us(detected_at) - epoch_us(event_at)) / 1e6)) AS waits
    FROM timed_transactions
    WHERE detected_at IS NOT NULL
    GROUP BY 1
)
SELECT
    * EXCLUDE (waits),
    waits[(measured_count * 50 + 99) // 100] AS p50_s,
    waits[(measured_count * 95 + 99) // 100] AS p95_s,
    waits[(measured_count * 99 + 99) // 100] AS p99_s,
    waits[measured_count] AS max_s
FROM days
