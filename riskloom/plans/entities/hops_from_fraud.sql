-- uses: links
WITH RECURSIVE reached(customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM stored_transactions
    WHERE class_label = 1 AND customer_id IS NOT NULL
    UNION ALL
    SELECT b.customer_id, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links a USING (customer_id) JOIN links b USING (device_id)
    WHERE b.customer_id NOT IN (SELECT seen.customer_id FROM recurring.reached AS seen)
    GROUP BY b.customer_id
)
SELECT * FROM reached
