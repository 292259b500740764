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
, totals AS (
    SELECT d.order_id, CAST(round(sum(p.price * d.quantity), 2) AS DECIMAL(38,2)) AS total
    FROM v2_lines d LEFT JOIN v2_products p ON p.product_id = d.product_id
    GROUP BY d.order_id
)
SELECT o.order_id,
       CASE WHEN e.emp_id IS NOT NULL THEN e.name || ' ' || e.last_name || ' ' || e.patronymic ELSE 'не назначен' END AS employee,
       c.name || ' ' || c.last_name || ' ' || c.patronymic AS customer,
       t.total,
       o.exec_date,
       CASE WHEN o.exec_date IS NULL THEN 'не доставлен'
            WHEN o.exec_date > o.delivery_date THEN 'с опозданием'
            ELSE 'вовремя' END AS delivery_status
FROM v2_orders o
JOIN totals t ON t.order_id = o.order_id
LEFT JOIN pd_employees e ON e.emp_id = o.emp_id
JOIN pd_customers c ON c.cust_id = o.cust_id
