SELECT o.emp_id,
       CAST(hour(o.order_date) AS INTEGER) AS hour_of_day,
       count(*) AS orders,
       count(o.exec_date) AS delivered,
       count(*) FILTER (WHERE o.exec_date > o.delivery_date) AS late,
       CASE WHEN count(o.exec_date) > 0
            THEN CAST(count(*) FILTER (WHERE o.exec_date > o.delivery_date) AS DOUBLE) / count(o.exec_date)
       END AS late_share
FROM pd_orders o
WHERE o.emp_id IN (SELECT emp_id FROM pd_employees)
GROUP BY o.emp_id, hour(o.order_date)
