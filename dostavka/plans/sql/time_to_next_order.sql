WITH orders AS (
    SELECT cust_id, order_date, lead(order_date) OVER (PARTITION BY cust_id ORDER BY order_date, order_id) AS next_date
    FROM pd_orders WHERE cust_id IS NOT NULL
), waits AS (
    SELECT ((epoch_us(coalesce(next_date, (SELECT max(order_date) FROM orders))) - epoch_us(order_date)) // 86400000000)::INT AS days,
           next_date IS NOT NULL AS ended
    FROM orders
), lengths AS (
    SELECT days, count(*) FILTER (ended) AS returned,
           (SELECT count(*) FROM waits AS longer WHERE longer.days >= waits.days) AS waiting
    FROM waits GROUP BY days
)
SELECT days, waiting, returned,
       (SELECT product(1 - shorter.returned / shorter.waiting) FROM lengths AS shorter
        WHERE shorter.returned > 0 AND shorter.days <= lengths.days) AS share_still_waiting
FROM lengths WHERE returned > 0
