-- uses: decoded_events
SELECT
    msg_partition,
    msg_offset,
    e.transaction_id,
    count(*) FILTER (a.account_id = e.account_id) AS account_alerts,
    count(*) FILTER (a.device_id = e.device_id) AS device_alerts,
    max(a.detected_at) AS last_alert_at
FROM decoded_events e
JOIN fraud_alerts a
    ON a.detected_at < e.msg_time AND (a.account_id = e.account_id OR a.device_id = e.device_id)
GROUP BY 1, 2, 3
