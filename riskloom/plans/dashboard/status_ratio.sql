SELECT
    status,
    count(id) AS transaction_count,
    transaction_count / greatest(sum(count(id)) OVER (), 1) * 100 AS share_pct,
    transaction_count / all_rows * 100 AS rate_pct,
    format('{:.1f}%', rate_pct) AS rate_text
FROM (VALUES ('APPROVED'), ('REJECTED')) AS statuses(status)
LEFT JOIN stored_transactions USING (status),
(SELECT greatest(count(*), 1) AS all_rows FROM stored_transactions)
GROUP BY status, all_rows
