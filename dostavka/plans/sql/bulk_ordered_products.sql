SELECT DISTINCT p.product_name, p.price
FROM pd_products p
JOIN pd_order_details d ON d.product_id = p.product_id
WHERE d.quantity > 9
