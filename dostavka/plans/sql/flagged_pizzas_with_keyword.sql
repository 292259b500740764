SELECT product_name, description, category_id
FROM pd_products
WHERE category_id = 1
  AND lower(description) LIKE '%базилик%'
  AND (hot = '1' OR vegan = '1')
