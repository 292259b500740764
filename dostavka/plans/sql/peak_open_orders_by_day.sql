WITH open_orders AS (
    SELECT order_date, exec_date FROM pd_orders WHERE exec_date > order_date
), steps AS (
    SELECT order_date AS moment, 1 AS step FROM open_orders
    UNION ALL SELECT exec_date, -1 FROM open_orders
    UNION ALL SELECT unnest(generate_series(
        date_trunc('day', min(order_date))::TIMESTAMP, max(exec_date), INTERVAL 1 DAY)), 0 FROM open_orders
), running AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment) AS n FROM steps GROUP BY moment
)
SELECT CAST(moment AS DATE) AS day, CAST(n AS BIGINT) AS peak_orders, moment AS peak_at
FROM running WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
