-- uses: decoded_events
SELECT
    msg_partition, msg_offset, transaction_id, customer_id, account_id, device_id, channel,
    transaction_type, merchant_id, location_name, event_time,
    features[1] AS elapsed_s, features[2] AS v1, features[3] AS v2, features[4] AS v3,
    features[5] AS v4, features[6] AS v5, features[7] AS v6, features[8] AS v7,
    features[9] AS v8, features[10] AS v9, features[11] AS v10, features[12] AS v11,
    features[13] AS v12, features[14] AS v13, features[15] AS v14, features[16] AS v15,
    features[17] AS v16, features[18] AS v17, features[19] AS v18, features[20] AS v19,
    features[21] AS v20, features[22] AS v21, features[23] AS v22, features[24] AS v23,
    features[25] AS v24, features[26] AS v25, features[27] AS v26, features[28] AS v27,
    features[29] AS v28, features[30] AS amount,
    class_label
FROM decoded_events
