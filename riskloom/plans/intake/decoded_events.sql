-- Every message with its event fields; the 30 features are one list.
WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM txn_messages),
objects AS (
    SELECT
        * EXCLUDE (text),
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM texts
),
tokens AS (
    SELECT
        *,
        json_extract(doc, [
            'Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12',
            'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23',
            'V24', 'V25', 'V26', 'V27', 'V28', 'Amount'
        ]) AS numbers
    FROM objects
)
SELECT
    * EXCLUDE (doc, numbers),
    doc IS NOT NULL AS well_formed,
    doc ->> 'transaction_id' AS transaction_id,
    doc ->> 'customer_id' AS customer_id,
    doc ->> 'account_id' AS account_id,
    doc ->> 'device_id' AS device_id,
    doc ->> 'channel' AS channel,
    doc ->> 'transaction_type' AS transaction_type,
    doc ->> 'merchant_id' AS merchant_id,
    doc ->> 'location' AS location_name,
    doc ->> 'event_time' AS event_time,
    [try_cast(token::VARCHAR AS DOUBLE) FOR token IN numbers] AS features,
    features[1] AS elapsed_s,
    features[30] AS amount,
    CASE WHEN json_type(doc, 'Class') LIKE '%BIGINT' THEN try_cast(doc ->> 'Class' AS INT) END
        AS class_label,
    coalesce(len([x FOR x IN features IF NOT isnan(x)]) = 30, false) AS is_complete,
    CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        THEN try_cast(event_time AS TIMESTAMP)
    END AS event_at
FROM tokens
