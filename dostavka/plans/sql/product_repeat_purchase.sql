WITH bought AS (
    SELECT DISTINCT d.product_id, o.cust_id, d.order_id
    FROM pd_order_details d
    JOIN pd_orders o ON o.order_id = d.order_id
    WHERE o.cust_id IS NOT NULL
      AND d.product_id IN (SELECT product_id FROM pd_products)
), per_buyer AS (
    SELECT product_id, cust_id, count(*) AS n FROM bought GROUP BY product_id, cust_id
)
SELECT product_id,
       count(*) AS buyers,
       count(*) FILTER (WHERE n > 1) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) AS repeat_share
FROM per_buyer
GROUP BY product_id
