SELECT e.name,
       CASE WHEN e.manager_id IS NULL THEN 'шеф'
            ELSE (SELECT m.name FROM pd_employees m WHERE m.emp_id = e.manager_id) END
       AS manager_name
FROM pd_employees e
