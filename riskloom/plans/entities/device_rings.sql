-- uses: links
WITH RECURSIVE reach(customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM links
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN links a ON a.customer_id = other JOIN links b USING (device_id)
),
members AS (SELECT customer_id, min(other) AS ring_id FROM reach GROUP BY customer_id),
sizes AS (
    SELECT
        ring_id,
        count(DISTINCT customer_id) AS ring_customers,
        count(DISTINCT device_id) AS ring_devices,
        count(DISTINCT customer_id) FILTER (
            customer_id IN (SELECT t.customer_id FROM stored_transactions t WHERE class_label = 1)
        ) AS ring_fraud_customers
    FROM members JOIN links USING (customer_id)
    GROUP BY ring_id
)
SELECT * FROM members JOIN sizes USING (ring_id)
