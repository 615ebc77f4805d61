-- uses: links
WITH RECURSIVE edges(node_type, node_id, far_type, far_id) AS (
    SELECT 'customer', customer_id, 'device', device_id FROM links
    UNION ALL
    SELECT 'device', device_id, 'customer', customer_id FROM links
),
counted AS (
    SELECT
        node_type,
        node_id,
        count(*) AS link_count,
        node_type = 'customer' AND node_id IN (SELECT customer_id FROM fraud_alerts) AS is_seed
    FROM edges
    GROUP BY node_type, node_id
),
nodes AS (SELECT *, if(is_seed, 1 / count(*) FILTER (is_seed) OVER (), 0) AS seed FROM counted),
steps(step, node_type, node_id, link_count, risk) AS (
    SELECT 0, node_type, node_id, link_count, seed FROM nodes
    UNION ALL
    SELECT
        step + 1, n.node_type, n.node_id, n.link_count,
        0.15 * n.seed + 0.85 * sum(steps.risk / steps.link_count)
    FROM steps
    JOIN edges USING (node_type, node_id)
    JOIN nodes n ON n.node_type = far_type AND n.node_id = far_id
    WHERE step < 10
    GROUP BY step, n.node_type, n.node_id, n.link_count, n.seed
)
SELECT node_type, node_id, link_count, risk FROM steps WHERE step = 10
