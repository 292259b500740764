SELECT c.category_name, p.product_name, p.description
FROM pd_products p
JOIN pd_categories c ON p.category_id = c.category_id
