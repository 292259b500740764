WITH states AS (
    SELECT order_id, changed_at AS moment, change_id, action <> 'D' AS there, cust_id, emp_id, delivery_date, exec_date, order_state
    FROM pd_order_changes WHERE action IN ('I', 'U', 'D')
    UNION ALL
    SELECT order_id, '-infinity'::TIMESTAMP, 0, TRUE, cust_id, emp_id, delivery_date, exec_date, order_state FROM pd_orders
), deadlines AS (
    SELECT DISTINCT order_id, delivery_date AS deadline FROM states
    WHERE delivery_date BETWEEN (SELECT min(changed_at) FROM pd_order_changes) AND (SELECT max(changed_at) FROM pd_order_changes)
), state_then AS (
    SELECT d.order_id, deadline, s.* EXCLUDE (order_id) FROM deadlines d JOIN states s ON s.order_id = d.order_id AND s.moment <= deadline
    QUALIFY row_number() OVER (PARTITION BY d.order_id, deadline ORDER BY moment DESC, change_id DESC) = 1
)
SELECT order_id, deadline, cust_id, emp_id FROM state_then
WHERE there AND delivery_date = deadline AND exec_date IS NULL AND order_state IS DISTINCT FROM 'CANCEL'
