WITH anchor AS (
    SELECT DISTINCT d.order_id
    FROM pd_order_details d
    JOIN pd_products p ON p.product_id = d.product_id
    JOIN pd_orders o ON o.order_id = d.order_id
    WHERE p.category_id = (SELECT category_id FROM pd_categories
                           WHERE lower(category_name) LIKE '%пицца%')
      AND (p.hot = '1' OR p.vegan = '1')
      AND year(o.order_date) = 2024 AND month(o.order_date) = 11
),
bought AS (
    SELECT DISTINCT product_id FROM pd_order_details
    WHERE order_id IN (SELECT order_id FROM anchor)
)
SELECT p.product_name, c.category_name
FROM bought b
JOIN pd_products p ON p.product_id = b.product_id
JOIN pd_categories c ON c.category_id = p.category_id
