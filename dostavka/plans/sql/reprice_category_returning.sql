SELECT CAST(round(price * 1.05, 0) AS DECIMAL(12,2)) AS price
FROM pd_products
WHERE category_id = (SELECT category_id FROM pd_categories
                     WHERE lower(category_name) LIKE 'десерт%')
