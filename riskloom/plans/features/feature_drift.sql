-- uses: history_values, decoded_events, feature_names
WITH sides AS (
    SELECT feature_name, x, false AS is_live FROM history_values
    UNION ALL
    SELECT feature_name, features[feature_no + 1], true FROM decoded_events, feature_names
),
shares AS (
    SELECT
        *,
        count(*) FILTER (NOT is_live) OVER (feature ORDER BY x)
            / nullif(count(*) FILTER (NOT is_live) OVER feature, 0) AS history_share,
        count(*) FILTER (is_live) OVER (feature ORDER BY x)
            / nullif(count(*) FILTER (is_live) OVER feature, 0) AS live_share
    FROM sides
    WHERE isfinite(x)
    WINDOW feature AS (PARTITION BY feature_name)
)
SELECT
    feature_name,
    count(*) FILTER (NOT is_live) AS history_count,
    count(*) FILTER (is_live) AS live_count,
    avg(x) FILTER (NOT is_live) AS history_mean,
    avg(x) FILTER (is_live) AS live_mean,
    max(abs(history_share - live_share)) AS ks_distance
FROM feature_names LEFT JOIN shares USING (feature_name)
GROUP BY feature_name
