-- uses: decided_events, feature_names
WITH variants AS (
    SELECT
        msg_partition, msg_offset, model_version, feature_no, feature_name, margin,
        features[feature_no + 1] AS feature_value,
        [if(i = feature_no + 1, 0, decided_events.z[i]) FOR i IN range(1, 31)] AS z
    FROM decided_events, feature_names
    WHERE age = 1 AND status = 'REJECTED'
),
leaves AS (
    SELECT
        msg_partition, msg_offset, feature_no, feature_name, feature_value, margin,
        -- Nodes count from 1 here, so the children of node n are 2n and 2n + 1.
        2 + (z[split_feature[1] + 1] >= split_value[1])::INT AS n1,
        2 * n1 + (z[split_feature[n1] + 1] >= split_value[n1])::INT AS n2,
        2 * n2 + (z[split_feature[n2] + 1] >= split_value[n2])::INT AS n3,
        2 * n3 + (z[split_feature[n3] + 1] >= split_value[n3])::INT AS n4,
        2 * n4 + (z[split_feature[n4] + 1] >= split_value[n4])::INT AS n5,
        leaf_value[n5 - 31] AS leaf
    FROM variants JOIN model_trees USING (model_version)
),
effects AS (
    SELECT
        msg_partition, msg_offset, feature_no, feature_name, feature_value,
        min(margin) - sum(leaf) AS effect
    FROM leaves
    GROUP BY ALL
)
SELECT
    msg_partition,
    msg_offset,
    row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY effect DESC, feature_no)::INT
        AS rank_no,
    feature_name,
    feature_value,
    effect
FROM effects
QUALIFY rank_no <= 3
