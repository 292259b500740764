SELECT CAST(max(year(o.order_date)) AS VARCHAR) AS year,
       rpad(strftime(make_date(2000, month(o.order_date), 1), '%B'), 9, ' ') AS month_name,
       count(o.order_id) AS total_orders,
       CAST(100 * count(*) FILTER (WHERE lower(o.order_state) LIKE '%end%') // count(o.order_id) AS VARCHAR) || '%' AS finished_orders,
       CAST(100 * count(*) FILTER (WHERE lower(o.order_state) LIKE '%cancel%') // count(o.order_id) AS VARCHAR) || '%' AS cancelled_orders,
       CAST(round(sum(p.price * d.quantity) FILTER (WHERE lower(o.order_state) LIKE '%end%' AND o.exec_date <= o.delivery_date)
                + sum(p.price * d.quantity * 0.85) FILTER (WHERE lower(o.order_state) LIKE '%end%' AND o.exec_date > o.delivery_date), 2)
            AS DECIMAL(38,2)) AS revenue
FROM pd_orders o
JOIN pd_order_details d ON d.order_id = o.order_id
JOIN pd_products p ON p.product_id = d.product_id
GROUP BY month(o.order_date)
