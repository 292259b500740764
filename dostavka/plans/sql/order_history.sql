WITH feed AS (
    SELECT * FROM pd_order_changes WHERE action IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY change_id DESC) = 1
), moments AS (
    SELECT order_id, NULL::TIMESTAMP AS moment, TRUE AS there,
           {'a': cust_id, 'b': emp_id, 'c': location_id, 'd': order_date, 'e': delivery_date, 'f': exec_date, 'g': order_state} AS s
    FROM pd_orders
    UNION ALL
    SELECT order_id, changed_at, action <> 'D',
           {'a': cust_id, 'b': emp_id, 'c': location_id, 'd': order_date, 'e': delivery_date, 'f': exec_date, 'g': order_state}
    FROM feed
), followed AS (
    SELECT *, row_number() OVER w AS place, lag(there) OVER w AS was_there, lag(s) OVER w AS before
    FROM moments WINDOW w AS (PARTITION BY order_id ORDER BY moment NULLS FIRST)
), turns AS (
    SELECT * FROM followed
    WHERE CASE WHEN place = 1 OR NOT was_there THEN there ELSE NOT there OR s IS DISTINCT FROM before END
), lasting AS (
    SELECT *, lead(moment) OVER (PARTITION BY order_id ORDER BY moment NULLS FIRST) AS ended FROM turns
)
SELECT order_id, s.a AS cust_id, s.b AS emp_id, s.c AS location_id, s.d AS order_date, s.e AS delivery_date,
       s.f AS exec_date, s.g AS order_state, moment AS valid_from, ended AS valid_to
FROM lasting WHERE there
