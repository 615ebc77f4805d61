-- The stored transactions with their event time as a timestamp, null if it is unreadable.
SELECT
    *,
    CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(event_time AS TIMESTAMP)
    END AS event_at
FROM stored_transactions
