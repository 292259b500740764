WITH v2_posts AS (
    SELECT row_number() OVER (ORDER BY post NULLS LAST) AS post_id, post
    FROM (SELECT DISTINCT post FROM pd_employees)
),
v2_link AS (
    SELECT row_number() OVER (ORDER BY e.emp_id) AS id, p.post_id, e.emp_id AS employee_id
    FROM pd_employees e JOIN v2_posts p ON p.post = e.post
)
SELECT p.post AS vacancy,
       CAST(floor(avg(2024 - year(e.birthday))) AS BIGINT) AS avg_age,
       CAST(min(2024 - year(e.birthday)) AS INTEGER) AS min_age,
       CAST(max(2024 - year(e.birthday)) AS INTEGER) AS max_age
FROM pd_employees e
JOIN v2_link l ON l.employee_id = e.emp_id
JOIN v2_posts p ON p.post_id = l.post_id
GROUP BY p.post
