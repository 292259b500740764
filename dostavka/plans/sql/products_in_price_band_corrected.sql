SELECT product_name, price, hot, vegan
FROM pd_products
WHERE category_id = 1 AND hot = '1'
  AND ((vegan = '0' AND price BETWEEN 460 AND 510)
    OR (vegan = '1' AND price BETWEEN 460 AND 560))
