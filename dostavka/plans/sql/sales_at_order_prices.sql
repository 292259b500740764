WITH history AS (
    SELECT * FROM pd_product_prices
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY price_id DESC) = 1
), lines AS (
    SELECT d.product_id, d.quantity, o.order_date
    FROM pd_order_details d JOIN pd_orders o ON o.order_id = d.order_id
    WHERE d.product_id IS NOT NULL
), priced AS (
    SELECT l.*, h.price
    FROM lines l ASOF LEFT JOIN history h
        ON h.product_id = l.product_id AND l.order_date >= h.valid_from
)
SELECT p.product_id,
    CAST(date_trunc('month', p.order_date) AS DATE) AS month,
    CAST(sum(p.quantity) AS BIGINT) AS quantity,
    CAST(sum(p.price * p.quantity) AS DECIMAL(38, 2)) AS value_at_order,
    CAST(sum(t.price * p.quantity) AS DECIMAL(38, 2)) AS value_today,
    count(*) FILTER (WHERE p.price IS NULL) AS unpriced_lines
FROM priced p LEFT JOIN pd_products t ON t.product_id = p.product_id
GROUP BY 1, 2
