WITH v2_posts AS (
    SELECT row_number() OVER (ORDER BY post NULLS LAST) AS post_id, post
    FROM (SELECT DISTINCT post FROM pd_employees)
),
v2_link AS (
    SELECT row_number() OVER (ORDER BY e.emp_id) AS id, p.post_id, e.emp_id AS employee_id
    FROM pd_employees e JOIN v2_posts p ON p.post = e.post
)
SELECT l.id, l.post_id, l.employee_id, p.post
FROM v2_link l JOIN v2_posts p ON p.post_id = l.post_id
