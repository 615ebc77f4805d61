-- Each complete event as decided by each bundle.
-- uses: decoded_events, bundles
WITH scaled AS (
    SELECT *, [(features[i] - feature_mean[i]) / divisor[i] FOR i IN range(1, 31)] AS z
    FROM decoded_events, bundles
    WHERE is_complete
),
leaves AS (
    SELECT
        msg_partition, msg_offset, model_version,
        -- Nodes count from 1 here, so the children of node n are 2n and 2n + 1.
        2 + (z[split_feature[1] + 1] >= split_value[1])::INT AS n1,
        2 * n1 + (z[split_feature[n1] + 1] >= split_value[n1])::INT AS n2,
        2 * n2 + (z[split_feature[n2] + 1] >= split_value[n2])::INT AS n3,
        2 * n3 + (z[split_feature[n3] + 1] >= split_value[n3])::INT AS n4,
        2 * n4 + (z[split_feature[n4] + 1] >= split_value[n4])::INT AS n5,
        leaf_value[n5 - 31] AS leaf
    FROM scaled JOIN model_trees USING (model_version)
),
margins AS (
    SELECT msg_partition, msg_offset, model_version, sum(leaf) AS margin FROM leaves GROUP BY ALL
)
SELECT
    *,
    1 / (1 + exp(-margin)) AS fraud_probability,
    trunc(fraud_probability * 100)::INT AS risk_score,
    if(fraud_probability >= threshold, 'REJECTED', 'APPROVED') AS status,
    if(fraud_probability >= threshold, 'HIGH_FRAUD_PROBABILITY', 'LOW_RISK') AS reason,
    CASE
        WHEN risk_score >= 90 THEN 'CRITICAL'
        WHEN risk_score >= 80 THEN 'HIGH'
        WHEN risk_score >= 70 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS alert_level
FROM scaled JOIN margins USING (msg_partition, msg_offset, model_version)
