WITH feed AS (
    SELECT * FROM pd_order_changes WHERE action IN ('I', 'U', 'D')
), last_change AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), new_raw AS (
    SELECT * FROM pd_orders WHERE order_id NOT IN (SELECT order_id FROM feed)
    UNION ALL
    SELECT order_id, cust_id, emp_id, location_id, order_date, delivery_date, exec_date, order_state
    FROM last_change WHERE action <> 'D'
), old_orders AS (
    SELECT * REPLACE (CASE WHEN exec_date IS NOT NULL THEN 'END' ELSE order_state END AS order_state)
    FROM pd_orders WHERE exec_date IS NOT NULL OR order_state IS DISTINCT FROM 'CANCEL'
), new_orders AS (
    SELECT * REPLACE (CASE WHEN exec_date IS NOT NULL THEN 'END' ELSE order_state END AS order_state)
    FROM new_raw WHERE exec_date IS NOT NULL OR order_state IS DISTINCT FROM 'CANCEL'
), old_lines AS (
    SELECT * FROM pd_order_details
    WHERE order_id NOT IN (SELECT order_id FROM pd_orders WHERE exec_date IS NULL AND order_state = 'CANCEL')
), new_lines AS (
    SELECT * FROM pd_order_details
    WHERE order_id NOT IN (SELECT order_id FROM feed WHERE action = 'D')
      AND order_id NOT IN (SELECT order_id FROM new_raw WHERE exec_date IS NULL AND order_state = 'CANCEL')
), unchanged(table_name, n) AS (
    SELECT 'pd_categories', count(*) FROM pd_categories
    UNION ALL SELECT 'pd_products', count(*) FROM pd_products
    UNION ALL SELECT 'pd_customers', count(*) FROM pd_customers
    UNION ALL SELECT 'pd_employees', count(*) FROM pd_employees
    UNION ALL SELECT 'pd_locations', count(*) FROM pd_locations
    UNION ALL SELECT 'pd_employee_phone_number', count(*) FROM pd_employees
    UNION ALL SELECT 'pd_posts', count(*) FROM (SELECT DISTINCT post FROM pd_employees)
    UNION ALL SELECT 'pd_employee_post', count(post) FROM pd_employees
    UNION ALL SELECT 'pd_areas', count(DISTINCT area) FROM pd_locations
)
SELECT table_name, n AS rows_before, n AS rows_after, 0::BIGINT AS rows_removed, 0::BIGINT AS rows_added
FROM unchanged
UNION ALL
SELECT 'pd_orders', (SELECT count(*) FROM old_orders), (SELECT count(*) FROM new_orders),
       (SELECT count(*) FROM (SELECT * FROM old_orders EXCEPT ALL SELECT * FROM new_orders)),
       (SELECT count(*) FROM (SELECT * FROM new_orders EXCEPT ALL SELECT * FROM old_orders))
UNION ALL
SELECT 'pd_order_details', (SELECT count(*) FROM old_lines), (SELECT count(*) FROM new_lines),
       (SELECT count(*) FROM (SELECT * FROM old_lines EXCEPT ALL SELECT * FROM new_lines)),
       (SELECT count(*) FROM (SELECT * FROM new_lines EXCEPT ALL SELECT * FROM old_lines))
