WITH sizes AS (
    SELECT order_id, count(DISTINCT product_id) AS n
    FROM pd_order_details
    WHERE product_id IS NOT NULL
    GROUP BY order_id
)
SELECT coalesce(s.n, 0) AS distinct_products,
       count(*) AS delivered,
       count(*) FILTER (WHERE o.exec_date > o.delivery_date) AS late,
       CAST(count(*) FILTER (WHERE o.exec_date > o.delivery_date) AS DOUBLE) / count(*) AS late_share
FROM pd_orders o
LEFT JOIN sizes s ON s.order_id = o.order_id
WHERE o.exec_date IS NOT NULL
GROUP BY 1
