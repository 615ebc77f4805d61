-- uses: kpi_summary, status_ratio, risk_distribution, count_series, amount_series
-- uses: recent_transactions, recent_alerts
WITH items(report, item_no, item_name, item_value) AS (
    SELECT
        'kpi_summary',
        unnest([1, 2, 3, 4, 5, 6]),
        unnest([
            'total_transactions', 'approved_count', 'rejected_count', 'fraud_alert_count',
            'fraud_rate', 'avg_risk'
        ]),
        unnest([
            total_transactions, approved_count, rejected_count, fraud_alert_count,
            fraud_rate, avg_risk
        ])
    FROM kpi_summary
    UNION ALL
    SELECT 'status_ratio', if(status = 'APPROVED', 1, 2), status, share_pct FROM status_ratio
    UNION ALL
    SELECT 'risk_distribution', risk_order, risk_level, transaction_count FROM risk_distribution
    UNION ALL
    SELECT 'count_series', point_no, time_bucket::VARCHAR, transaction_count FROM count_series
    UNION ALL
    SELECT 'amount_series', point_no, time_bucket::VARCHAR, transaction_volume FROM amount_series
    UNION ALL
    SELECT 'recent_transactions', row_no, transaction_id, risk_score FROM recent_transactions
    UNION ALL
    SELECT 'recent_alerts', row_no, transaction_id, risk_score FROM recent_alerts
)
SELECT * FROM items WHERE EXISTS (FROM stored_transactions)
