WITH orders AS (
    SELECT cust_id, order_date FROM pd_orders WHERE cust_id IS NOT NULL
), firsts AS (
    SELECT cust_id, min(order_date) AS first_order FROM orders GROUP BY cust_id
), per_customer AS (
    SELECT f.cust_id, f.first_order,
           count(*) FILTER (WHERE o.order_date <= f.first_order + INTERVAL 30 DAY) AS n30,
           count(*) FILTER (WHERE o.order_date <= f.first_order + INTERVAL 60 DAY) AS n60,
           count(*) FILTER (WHERE o.order_date <= f.first_order + INTERVAL 90 DAY) AS n90
    FROM firsts f JOIN orders o ON o.cust_id = f.cust_id
    GROUP BY f.cust_id, f.first_order
), cohorts AS (
    SELECT CAST(date_trunc('month', first_order) AS DATE) AS cohort_month,
           count(*) AS customers,
           count(*) FILTER (WHERE n30 > 1) AS n30,
           count(*) FILTER (WHERE n60 > 1) AS n60,
           count(*) FILTER (WHERE n90 > 1) AS n90,
           max(first_order) + INTERVAL 30 DAY AS end30,
           max(first_order) + INTERVAL 60 DAY AS end60,
           max(first_order) + INTERVAL 90 DAY AS end90,
           (SELECT max(order_date) FROM orders) AS last_order
    FROM per_customer
    GROUP BY 1
)
SELECT cohort_month,
       customers,
       CASE WHEN end30 <= last_order THEN n30 END AS returned_30d,
       CASE WHEN end60 <= last_order THEN n60 END AS returned_60d,
       CASE WHEN end90 <= last_order THEN n90 END AS returned_90d,
       CASE WHEN end30 <= last_order THEN CAST(n30 AS DOUBLE) / customers END AS return_share_30d,
       CASE WHEN end60 <= last_order THEN CAST(n60 AS DOUBLE) / customers END AS return_share_60d,
       CASE WHEN end90 <= last_order THEN CAST(n90 AS DOUBLE) / customers END AS return_share_90d
FROM cohorts
