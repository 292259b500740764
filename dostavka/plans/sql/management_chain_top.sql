WITH RECURSIVE walk(emp_id, cur, levels, seen, cyc) AS (
    SELECT emp_id, emp_id, 0, [emp_id], false FROM pd_employees
    UNION ALL
    SELECT w.emp_id, m.emp_id, w.levels + 1, list_append(w.seen, m.emp_id),
           list_contains(w.seen, m.emp_id)
    FROM walk w
    JOIN pd_employees e ON e.emp_id = w.cur
    JOIN pd_employees m ON m.emp_id = e.manager_id
    WHERE NOT w.cyc
)
SELECT emp_id,
       CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, levels) END AS top_emp_id,
       CASE WHEN bool_or(cyc) THEN NULL ELSE CAST(max(levels) AS INTEGER) END AS levels
FROM walk
GROUP BY emp_id
