SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, 'executed_not_closed' AS rule_name,
       count(*) FILTER (WHERE exec_date IS NOT NULL AND order_state IS DISTINCT FROM 'END') AS orders
FROM pd_orders GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, 'executed_but_cancelled' AS rule_name,
       count(*) FILTER (WHERE exec_date IS NOT NULL AND upper(trim(order_state)) = 'CANCEL') AS orders
FROM pd_orders GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, 'state_spelling' AS rule_name,
       count(*) FILTER (WHERE order_state IS NOT NULL AND order_state NOT IN ('END','CANCEL','NEW','PENDING','DELIVERING') AND upper(trim(order_state)) IN ('END','CANCEL','NEW','PENDING','DELIVERING')) AS orders
FROM pd_orders GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, 'state_unknown' AS rule_name,
       count(*) FILTER (WHERE order_state IS NULL OR upper(trim(order_state)) NOT IN ('END','CANCEL','NEW','PENDING','DELIVERING')) AS orders
FROM pd_orders GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, 'executed_before_placed' AS rule_name,
       count(*) FILTER (WHERE exec_date < order_date) AS orders
FROM pd_orders GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, 'deadline_before_placed' AS rule_name,
       count(*) FILTER (WHERE delivery_date < order_date) AS orders
FROM pd_orders GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, 'no_deadline' AS rule_name,
       count(*) FILTER (WHERE delivery_date IS NULL) AS orders
FROM pd_orders GROUP BY 1
