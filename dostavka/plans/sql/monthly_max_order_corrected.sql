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
, order_price AS (
    SELECT d.order_id, sum(p.price * d.quantity) AS order_total
    FROM v2_lines d JOIN v2_products p ON p.product_id = d.product_id
    GROUP BY d.order_id
),
dated AS (
    SELECT o.delivery_date, op.order_total
    FROM order_price op JOIN v2_orders o ON o.order_id = op.order_id
)
SELECT CAST(year(any_value(delivery_date)) AS VARCHAR) AS year,
       rpad(strftime(make_date(2000, month(any_value(delivery_date)), 1), '%B'), 9, ' ') AS month_name,
       CAST(max(order_total) AS DECIMAL(38,2)) AS max_order_total
FROM dated
GROUP BY year(delivery_date), month(delivery_date)
