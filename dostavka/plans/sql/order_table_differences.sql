WITH feed AS (
    SELECT * FROM pd_order_changes WHERE action IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), new AS (
    SELECT order_id, cust_id, emp_id, location_id, order_date, delivery_date, exec_date, order_state
    FROM feed WHERE action <> 'D'
    UNION ALL
    SELECT * FROM pd_orders WHERE order_id NOT IN (SELECT order_id FROM feed)
), fields AS (
    SELECT o.order_id, unnest([
        {'c': 'cust_id', 'o': o.cust_id::VARCHAR, 'n': n.cust_id::VARCHAR},
        {'c': 'emp_id', 'o': o.emp_id::VARCHAR, 'n': n.emp_id::VARCHAR},
        {'c': 'location_id', 'o': o.location_id::VARCHAR, 'n': n.location_id::VARCHAR},
        {'c': 'order_date', 'o': strftime(o.order_date, '%Y-%m-%d %H:%M:%S.%f'), 'n': strftime(n.order_date, '%Y-%m-%d %H:%M:%S.%f')},
        {'c': 'delivery_date', 'o': strftime(o.delivery_date, '%Y-%m-%d %H:%M:%S.%f'), 'n': strftime(n.delivery_date, '%Y-%m-%d %H:%M:%S.%f')},
        {'c': 'exec_date', 'o': strftime(o.exec_date, '%Y-%m-%d %H:%M:%S.%f'), 'n': strftime(n.exec_date, '%Y-%m-%d %H:%M:%S.%f')},
        {'c': 'order_state', 'o': o.order_state, 'n': n.order_state}]) AS f
    FROM pd_orders o JOIN new n USING (order_id)
)
SELECT order_id, 'changed' AS difference, f.c AS column_name, f.o AS old_value, f.n AS new_value
FROM fields WHERE f.o IS DISTINCT FROM f.n
UNION ALL
SELECT order_id, 'added', NULL, NULL, NULL FROM new WHERE order_id NOT IN (SELECT order_id FROM pd_orders)
UNION ALL
SELECT order_id, 'removed', NULL, NULL, NULL FROM pd_orders WHERE order_id NOT IN (SELECT order_id FROM new)
