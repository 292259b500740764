WITH head AS (
    SELECT emp_id FROM pd_employees WHERE lower(last_name) LIKE 'баранов%'
)
SELECT o.order_id, e.name, coalesce(l.area, 'нет') AS area
FROM pd_orders o
JOIN pd_employees e ON e.emp_id = o.emp_id
JOIN pd_locations l ON l.location_id = o.location_id
WHERE (e.emp_id = (SELECT emp_id FROM head) OR e.manager_id = (SELECT emp_id FROM head))
