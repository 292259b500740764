WITH ov AS (
    SELECT d.order_id, sum(p.price * d.quantity) AS v
    FROM pd_order_details d JOIN pd_products p ON p.product_id = d.product_id
    GROUP BY d.order_id
)
SELECT o.cust_id,
       count(*) AS orders,
       min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date,
       CAST(sum(ov.v) AS DECIMAL(38,2)) AS total_spent
FROM pd_orders o LEFT JOIN ov ON ov.order_id = o.order_id
WHERE o.cust_id IN (SELECT cust_id FROM pd_customers)
GROUP BY o.cust_id
