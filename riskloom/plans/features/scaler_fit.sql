-- uses: history_values, feature_names
SELECT
    feature_no,
    feature_name,
    count(x) AS row_count,
    avg(x) AS feature_mean,
    if(min(x) = max(x), 0, stddev_pop(x)) AS feature_std,
    if(feature_std = 0, 1, feature_std) AS divisor
FROM feature_names LEFT JOIN (FROM history_values WHERE is_usable) USING (feature_no, feature_name)
GROUP BY 1, 2
