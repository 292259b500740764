SELECT cust_id,
       row_number() OVER (ORDER BY last_name NULLS LAST, name NULLS LAST,
                                   patronymic NULLS LAST, cust_id) AS customer_key
FROM pd_customers
