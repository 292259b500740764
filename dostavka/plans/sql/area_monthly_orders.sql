WITH ov AS (
    SELECT d.order_id, sum(p.price * d.quantity) AS v
    FROM pd_order_details d JOIN pd_products p ON p.product_id = d.product_id
    GROUP BY d.order_id
)
SELECT l.area,
       CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       count(*) AS orders,
       count(o.exec_date) AS delivered,
       CAST(sum(ov.v) AS DECIMAL(38,2)) AS order_value
FROM pd_orders o
JOIN pd_locations l ON l.location_id = o.location_id
LEFT JOIN ov ON ov.order_id = o.order_id
GROUP BY 1, 2
