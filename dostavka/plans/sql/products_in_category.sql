SELECT * FROM pd_products WHERE category_id = 1
