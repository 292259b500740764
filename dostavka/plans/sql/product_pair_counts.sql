WITH basket AS (
    SELECT DISTINCT order_id, product_id FROM pd_order_details WHERE product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
