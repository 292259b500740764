SELECT product_name, price, hot, vegan
FROM pd_products
WHERE (category_id = 1 AND price BETWEEN 460 AND 510 AND vegan = '0')
   OR (price BETWEEN 460 AND 560 AND vegan = '1')
