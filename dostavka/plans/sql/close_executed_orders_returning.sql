SELECT 'END' AS order_state
FROM pd_orders
WHERE exec_date IS NOT NULL AND order_state IS DISTINCT FROM 'END'
