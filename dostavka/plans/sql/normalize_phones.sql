WITH v2_phones AS (
    SELECT row_number() OVER (ORDER BY emp_id) AS phone_id, phone,
           CAST(NULL AS VARCHAR) AS details, emp_id
    FROM pd_employees
)
SELECT * FROM v2_phones
