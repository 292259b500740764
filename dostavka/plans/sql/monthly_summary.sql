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
SELECT CAST(max(year(o.order_date)) AS VARCHAR) AS year,
       rpad(strftime(make_date(2000, month(o.order_date), 1), '%B'), 9, ' ') AS month_name,
       count(o.order_id) AS total_orders,
       CAST(100 * count(*) FILTER (WHERE lower(o.order_state) LIKE '%end%') // count(o.order_id) AS VARCHAR) || '%' AS finished_orders,
       CAST(100 * count(*) FILTER (WHERE lower(o.order_state) LIKE '%cancel%') // count(o.order_id) AS VARCHAR) || '%' AS cancelled_orders,
       CAST(round(sum(p.price * d.quantity) FILTER (WHERE lower(o.order_state) LIKE '%end%' AND o.exec_date <= o.delivery_date)
                + sum(p.price * d.quantity * 0.85) FILTER (WHERE lower(o.order_state) LIKE '%end%' AND o.exec_date > o.delivery_date), 2)
            AS DECIMAL(38,2)) AS revenue
FROM v2_orders o
JOIN v2_lines d ON d.order_id = o.order_id
JOIN v2_products p ON p.product_id = d.product_id
GROUP BY month(o.order_date)
