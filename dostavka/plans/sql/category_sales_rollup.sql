WITH lines AS (
    SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
           c.category_name,
           p.price * d.quantity AS v
    FROM pd_order_details d
    JOIN pd_products p ON p.product_id = d.product_id
    JOIN pd_orders o ON o.order_id = d.order_id
    LEFT JOIN pd_categories c ON c.category_id = p.category_id
)
SELECT month, category_name,
       CASE grouping(month, category_name)
            WHEN 0 THEN 'month_category' WHEN 1 THEN 'month'
            WHEN 2 THEN 'category' ELSE 'all' END AS level,
       count(*) AS lines,
       CAST(sum(v) AS DECIMAL(38,2)) AS revenue
FROM lines
GROUP BY CUBE (month, category_name)
