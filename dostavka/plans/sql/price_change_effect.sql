WITH history AS (
    SELECT * FROM pd_product_prices
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY price_id DESC) = 1
), changes AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price FROM history
), lines AS (
    SELECT d.product_id, d.quantity, o.order_date
    FROM pd_order_details d JOIN pd_orders o ON o.order_id = d.order_id
), span AS (
    SELECT min(order_date) AS first_order, max(order_date) AS last_order FROM pd_orders
)
SELECT c.price_id, c.product_id, c.valid_from, c.old_price, c.price AS new_price,
    CASE WHEN c.valid_from - INTERVAL 28 DAY >= any_value(s.first_order) THEN CAST(coalesce(sum(l.quantity)
        FILTER (WHERE l.order_date < c.valid_from), 0) AS BIGINT) END AS units_before,
    CASE WHEN c.valid_from + INTERVAL 28 DAY <= any_value(s.last_order) THEN CAST(coalesce(sum(l.quantity)
        FILTER (WHERE l.order_date >= c.valid_from), 0) AS BIGINT) END AS units_after
FROM changes c CROSS JOIN span s
LEFT JOIN lines l ON l.product_id = c.product_id
    AND l.order_date >= c.valid_from - INTERVAL 28 DAY
    AND l.order_date < c.valid_from + INTERVAL 28 DAY
WHERE c.price <> c.old_price
GROUP BY c.price_id, c.product_id, c.valid_from, c.old_price, c.price
