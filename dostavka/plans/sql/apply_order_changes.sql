WITH feed AS (
    SELECT * FROM pd_order_changes WHERE action IN ('I', 'U', 'D')
), last_change AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM pd_orders WHERE order_id NOT IN (SELECT order_id FROM feed)
    UNION ALL
    SELECT order_id, cust_id, emp_id, location_id, order_date, delivery_date, exec_date, order_state
    FROM last_change WHERE action <> 'D'
), line_counts AS (
    SELECT order_id, count(*) AS n FROM pd_order_details
    WHERE order_id NOT IN (SELECT order_id FROM feed WHERE action = 'D')
    GROUP BY order_id
)
SELECT o.*, coalesce(l.n, 0) AS lines
FROM current_orders o LEFT JOIN line_counts l ON l.order_id = o.order_id
