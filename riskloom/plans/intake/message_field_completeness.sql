-- uses: decoded_events, feature_names
WITH others AS (
    SELECT
        msg_time, transaction_id, customer_id, account_id, device_id, channel, transaction_type,
        merchant_id, location_name AS location, event_time, class_label::VARCHAR AS "Class"
    FROM decoded_events
),
fields AS (
    SELECT msg_time, field_name, false AS is_feature, text IS NULL AS is_missing
    FROM others UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (msg_time))))
    UNION ALL
    SELECT msg_time, wire_name, true, coalesce(isnan(features[feature_no + 1]), true)
    FROM decoded_events, feature_names
)
SELECT
    msg_time::DATE AS msg_day,
    field_name,
    is_feature,
    count(*) AS message_count,
    count(*) FILTER (is_missing) AS missing_count,
    missing_count / message_count AS missing_share
FROM fields
GROUP BY 1, 2, 3
