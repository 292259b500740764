SELECT e.emp_id,
       any_value(e.name || ' ' || e.last_name || ' ' || e.patronymic) AS courier_name,
       count(*) AS orders,
       count(o.exec_date) AS delivered,
       count(*) FILTER (WHERE o.exec_date <= o.delivery_date) AS on_time,
       count(*) FILTER (WHERE o.exec_date > o.delivery_date) AS late,
       count(*) FILTER (WHERE o.exec_date IS NULL) AS undelivered,
       CASE WHEN count(o.exec_date) > 0
            THEN CAST(count(*) FILTER (WHERE o.exec_date <= o.delivery_date) AS DOUBLE) / count(o.exec_date)
       END AS on_time_share
FROM pd_orders o JOIN pd_employees e ON e.emp_id = o.emp_id
GROUP BY e.emp_id
