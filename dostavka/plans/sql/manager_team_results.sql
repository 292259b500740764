WITH RECURSIVE team(head, member) AS (
    SELECT manager_id, manager_id FROM pd_employees
    WHERE manager_id <> emp_id AND manager_id IN (SELECT emp_id FROM pd_employees)
    UNION
    SELECT head, emp_id FROM team JOIN pd_employees ON manager_id = member
)
SELECT head AS emp_id,
       count(DISTINCT member) AS team_size,
       count(order_id) AS orders,
       count(exec_date) AS delivered,
       count(*) FILTER (exec_date <= delivery_date) AS on_time,
       count(*) FILTER (exec_date > delivery_date) AS late,
       count(*) FILTER (exec_date <= delivery_date) / nullif(count(exec_date), 0) AS on_time_share
FROM team LEFT JOIN pd_orders ON emp_id = member
GROUP BY head
