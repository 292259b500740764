WITH order_value AS (
    SELECT d.order_id, sum(p.price * d.quantity) AS total
    FROM pd_order_details d JOIN pd_products p ON p.product_id = d.product_id
    GROUP BY d.order_id
), measures AS (
    SELECT o.cust_id, max(o.order_date) AS latest, count(*) AS orders, coalesce(sum(v.total), 0) AS total
    FROM pd_orders o LEFT JOIN order_value v ON v.order_id = o.order_id
    WHERE o.order_date < TIMESTAMP '2024-11-15' AND o.cust_id IN (SELECT cust_id FROM pd_customers)
    GROUP BY o.cust_id
)
SELECT cust_id,
    CAST(1 + 5 * (rank() OVER (ORDER BY latest) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM measures
