WITH closed AS (
    SELECT order_id, cust_id, emp_id, location_id, order_date, delivery_date, exec_date,
           CASE WHEN exec_date IS NOT NULL AND order_state IS DISTINCT FROM 'END'
                THEN 'END' ELSE order_state END AS order_state
    FROM pd_orders
)
SELECT * FROM closed
