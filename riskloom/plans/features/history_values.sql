-- One row per history row and feature.
-- uses: history_rows, feature_names
SELECT row_id, class_label, is_usable, feature_no, feature_name, features[feature_no + 1] AS x
FROM history_rows, feature_names
