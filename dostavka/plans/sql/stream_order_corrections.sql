SELECT change_id, c.order_id, changed_at, o.order_state AS state_before, c.order_state AS state_after,
       o.emp_id IS DISTINCT FROM c.emp_id AS courier_changed,
       o.location_id IS DISTINCT FROM c.location_id AS address_changed,
       o.delivery_date IS DISTINCT FROM c.delivery_date AS deadline_changed
FROM pd_order_changes c JOIN pd_orders o ON c.order_id = o.order_id
WHERE action IN ('I', 'U')
