WITH parts AS (
    SELECT product_id, unnest(string_split(lower(string_split(description, '.')[1]), ',')) AS part
    FROM pd_products
), named AS (
    SELECT DISTINCT product_id, trim(regexp_replace(part, '[\s\x0B\p{Z}]+', ' ', 'g')) AS ingredient FROM parts
)
SELECT ingredient,
       CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT product_id) AS products
FROM named JOIN pd_order_details USING (product_id) JOIN pd_orders USING (order_id)
WHERE ingredient <> '' AND quantity BETWEEN 1 AND 100
GROUP BY ALL
