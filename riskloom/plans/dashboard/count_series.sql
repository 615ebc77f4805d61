-- uses: repaired_rows
WITH placed AS (
    SELECT
        CASE
            WHEN count(DISTINCT detected_at) OVER () >= 10 THEN detected_at
            ELSE TIMESTAMP '2025-05-24 00:00:00' - row_no * INTERVAL 25 MILLISECOND
        END AS moment
    FROM repaired_rows
    WHERE table_name = 'stored_transactions' AND row_no <= 5000
),
shown AS (
    SELECT time_bucket(INTERVAL 30 SECOND, moment) AS bucket, count(*) AS transaction_count
    FROM placed
    GROUP BY bucket
    QUALIFY count(*) OVER () <= 3 OR bucket < max(bucket) OVER ()
    ORDER BY bucket DESC
    LIMIT 30
)
SELECT
    row_number() OVER (ORDER BY bucket)::INT AS point_no,
    bucket AS time_bucket,
    transaction_count,
    max(transaction_count) OVER () AS peak_count
FROM shown
