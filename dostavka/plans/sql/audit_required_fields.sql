WITH v2_products AS (
    SELECT product_id, product_name, description, category_id,
           CASE WHEN category_id = (SELECT category_id FROM pd_categories
                                    WHERE lower(category_name) LIKE 'десерт%')
                THEN CAST(round(price * 1.05, 0) AS DECIMAL(12,2))
                ELSE price END AS price,
           hot, vegan
    FROM pd_products
),
closed AS (
    SELECT order_id, cust_id, emp_id, location_id, order_date, delivery_date, exec_date,
           CASE WHEN exec_date IS NOT NULL AND order_state IS DISTINCT FROM 'END'
                THEN 'END' ELSE order_state END AS order_state
    FROM pd_orders
),
v2_orders AS (
    SELECT * FROM closed WHERE order_state IS DISTINCT FROM 'CANCEL'
),
v2_lines AS (
    SELECT d.* FROM pd_order_details d
    WHERE NOT EXISTS (SELECT 1 FROM closed c
                      WHERE c.order_id = d.order_id AND c.order_state = 'CANCEL')
),
v2_posts AS (
    SELECT row_number() OVER (ORDER BY post NULLS LAST) AS post_id, post
    FROM (SELECT DISTINCT post FROM pd_employees)
),
v2_link AS (
    SELECT row_number() OVER (ORDER BY e.emp_id) AS id, p.post_id, e.emp_id AS employee_id
    FROM pd_employees e JOIN v2_posts p ON p.post = e.post
),
v2_areas AS (
    SELECT row_number() OVER (ORDER BY area) AS area_id, area AS area_name
    FROM (SELECT DISTINCT area FROM pd_locations WHERE area IS NOT NULL)
),
v2_phones AS (
    SELECT row_number() OVER (ORDER BY emp_id) AS phone_id, phone,
           CAST(NULL AS VARCHAR) AS details, emp_id
    FROM pd_employees
),
v2_locations AS (
    SELECT l.location_id, l.street, l.house_number, l.apartment,
           CAST(a.area_id AS VARCHAR) AS area_id
    FROM pd_locations l LEFT JOIN v2_areas a ON a.area_name = l.area
),
v2_employees AS (
    SELECT emp_id, name, last_name, patronymic, manager_id, birthday FROM pd_employees
)
SELECT 'pd_categories' AS table_name, 'not_null_category_name' AS rule_name, CAST(coalesce((SELECT count(*) FROM pd_categories WHERE category_name IS NULL), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'pd_products' AS table_name, 'not_null_product_name' AS rule_name, CAST(coalesce((SELECT count(*) FROM v2_products WHERE product_name IS NULL), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'pd_customers' AS table_name, 'not_null_customer_name' AS rule_name, CAST(coalesce((SELECT count(*) FROM pd_customers WHERE name IS NULL), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'pd_areas' AS table_name, 'not_null_area_name' AS rule_name, CAST(coalesce((SELECT count(*) FROM v2_areas WHERE area_name IS NULL), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'pd_locations' AS table_name, 'not_null_street' AS rule_name, CAST(coalesce((SELECT count(*) FROM v2_locations WHERE street IS NULL), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'pd_locations' AS table_name, 'not_null_house_number' AS rule_name, CAST(coalesce((SELECT count(*) FROM v2_locations WHERE house_number IS NULL), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'pd_categories' AS table_name, 'category_name_is_not_empty' AS rule_name, CAST(coalesce((SELECT count(*) FROM pd_categories WHERE length(category_name) = 0), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'pd_products' AS table_name, 'product_name_is_not_empty' AS rule_name, CAST(coalesce((SELECT count(*) FROM v2_products WHERE length(product_name) = 0), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'pd_customers' AS table_name, 'name_is_not_empty' AS rule_name, CAST(coalesce((SELECT count(*) FROM pd_customers WHERE length(name) = 0), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'pd_areas' AS table_name, 'area_name_is_not_empty' AS rule_name, CAST(coalesce((SELECT count(*) FROM v2_areas WHERE length(area_name) = 0), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'pd_locations' AS table_name, 'street_name_is_not_empty' AS rule_name, CAST(coalesce((SELECT count(*) FROM v2_locations WHERE length(street) = 0), 0) AS BIGINT) AS violations
