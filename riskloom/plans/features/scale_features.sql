-- uses: csv_records, scaler_fit
WITH scaler AS (
    SELECT
        list(feature_mean ORDER BY feature_no) AS means,
        list(divisor ORDER BY feature_no) AS divisors
    FROM scaler_fit
)
SELECT
    file_id,
    line_no,
    [(features[i] - means[i]) / divisors[i] FOR i IN range(1, 31)] AS scaled_features,
    class_label
FROM csv_records, scaler
