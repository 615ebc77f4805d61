-- uses: history_values, feature_names
SELECT
    feature_name,
    class_label,
    count(x) AS value_count,
    count(row_id) - count(x) AS bad_count,
    min(x) AS min_value,
    max(x) AS max_value,
    avg(x) AS mean_value,
    stddev_pop(x) AS std_value,
    median(x) AS median_value
FROM (FROM feature_names, (VALUES (0), (1)) AS labels(class_label))
LEFT JOIN (SELECT * REPLACE (if(isfinite(x), x, NULL) AS x) FROM history_values)
    USING (feature_name, class_label)
GROUP BY 1, 2
