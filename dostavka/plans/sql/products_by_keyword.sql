SELECT product_name, description
FROM pd_products
WHERE lower(description) LIKE '%моцарелла%'
