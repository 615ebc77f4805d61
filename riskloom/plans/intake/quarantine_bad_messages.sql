-- uses: decoded_events, feature_names
WITH wire AS (SELECT list(wire_name ORDER BY feature_no) AS names FROM feature_names)
SELECT
    msg_partition,
    msg_offset,
    transaction_id,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'EMPTY'
        WHEN NOT well_formed THEN 'MALFORMED'
        ELSE 'BAD_FEATURE'
    END AS cause,
    [names[i] FOR i IN range(1, 31) IF well_formed AND coalesce(isnan(features[i]), true)]
        AS bad_features,
    coalesce(octet_length(msg_value), 0)::INT AS value_bytes
FROM decoded_events, wire
WHERE NOT is_complete
