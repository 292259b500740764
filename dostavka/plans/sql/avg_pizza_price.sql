WITH v2_products AS (
    SELECT product_id, product_name, description, category_id,
           CASE WHEN category_id = (SELECT category_id FROM pd_categories
                                    WHERE lower(category_name) LIKE 'десерт%')
                THEN CAST(round(price * 1.05, 0) AS DECIMAL(12,2))
                ELSE price END AS price,
           hot, vegan
    FROM pd_products
)
SELECT CASE WHEN count(p.price) > 0 THEN CAST(CAST((CASE WHEN CAST(sum(p.price) * 100 AS HUGEINT) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(p.price) * 100 AS HUGEINT)) + count(p.price)) // (2 * count(p.price))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_price
FROM v2_products p JOIN pd_categories c ON c.category_id = p.category_id
WHERE lower(c.category_name) LIKE '%пицца%'
