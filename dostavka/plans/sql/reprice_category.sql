WITH v2_products AS (
    SELECT product_id, product_name, description, category_id,
           CASE WHEN category_id = (SELECT category_id FROM pd_categories
                                    WHERE lower(category_name) LIKE 'десерт%')
                THEN CAST(round(price * 1.05, 0) AS DECIMAL(12,2))
                ELSE price END AS price,
           hot, vegan
    FROM pd_products
)
SELECT * FROM v2_products
