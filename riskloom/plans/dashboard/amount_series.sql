-- uses: repaired_rows
WITH plotted AS (
    SELECT detected_at, amount, row_number() OVER (ORDER BY detected_at DESC, id DESC) AS steps_back
    FROM repaired_rows
    WHERE table_name = 'stored_transactions' AND row_no <= 5000
    QUALIFY steps_back <= 1200
),
placed AS (
    SELECT
        amount,
        CASE
            WHEN count(DISTINCT detected_at) OVER () >= 10 THEN detected_at
            ELSE TIMESTAMP '2025-05-24 00:00:00' - steps_back * INTERVAL 1 SECOND
        END AS moment
    FROM plotted
),
shown AS (
    SELECT time_bucket(INTERVAL 10 SECOND, moment) AS bucket, sum(amount) AS transaction_volume
    FROM placed
    GROUP BY bucket
    ORDER BY bucket DESC
    LIMIT 30
)
SELECT
    row_number() OVER (ORDER BY bucket)::INT AS point_no,
    bucket AS time_bucket,
    transaction_volume
FROM shown
