WITH v2_products AS (
    SELECT product_id, product_name, description, category_id,
           CASE WHEN category_id = (SELECT category_id FROM pd_categories
                                    WHERE lower(category_name) LIKE 'десерт%')
                THEN CAST(round(price * 1.05, 0) AS DECIMAL(12,2))
                ELSE price END AS price,
           hot, vegan
    FROM pd_products
),
closed AS (
    SELECT order_id, cust_id, emp_id, location_id, order_date, delivery_date, exec_date,
           CASE WHEN exec_date IS NOT NULL AND order_state IS DISTINCT FROM 'END'
                THEN 'END' ELSE order_state END AS order_state
    FROM pd_orders
),
v2_orders AS (
    SELECT * FROM closed WHERE order_state IS DISTINCT FROM 'CANCEL'
),
v2_lines AS (
    SELECT d.* FROM pd_order_details d
    WHERE NOT EXISTS (SELECT 1 FROM closed c
                      WHERE c.order_id = d.order_id AND c.order_state = 'CANCEL')
)
SELECT max(c.name || ' ' || c.last_name || ' ' || c.patronymic) AS full_name,
       CAST(d.order_id AS VARCHAR) AS order_id,
       CAST(round(sum(p.price * d.quantity), 2) AS DECIMAL(38,2)) AS total
FROM v2_lines d
JOIN v2_orders o ON o.order_id = d.order_id
JOIN v2_products p ON p.product_id = d.product_id
JOIN pd_customers c ON c.cust_id = o.cust_id
WHERE p.price * d.quantity >= 3000
GROUP BY d.order_id
