-- uses: stream_kpi_monitor
SELECT
    *,
    format('{:,}', total_transactions) AS total_text,
    format('{:,}', approved_count) AS approved_text,
    format('{:,}', rejected_count) AS rejected_text,
    format('{:,}', fraud_alert_count) AS alert_text,
    format('{:.2f}%', fraud_rate) AS fraud_rate_text
FROM stream_kpi_monitor
