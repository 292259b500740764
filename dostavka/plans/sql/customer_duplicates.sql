WITH parts AS (
    SELECT cust_id,
           lower(trim(regexp_replace(coalesce(p, ''), '\s+', ' ', 'g'))) AS t,
           k
    FROM (
        SELECT cust_id, last_name AS p, 1 AS k FROM pd_customers
        UNION ALL SELECT cust_id, name, 2 FROM pd_customers
        UNION ALL SELECT cust_id, patronymic, 3 FROM pd_customers
    )
), romanized AS (
    SELECT cust_id, k,
           regexp_replace(translate(translate(
               replace(replace(replace(replace(replace(replace(replace(replace(t,
                   'ж', 'zh'), 'х', 'kh'), 'ц', 'ts'), 'ч', 'ch'), 'щ', 'shch'), 'ш', 'sh'),
                   'ю', 'iu'), 'я', 'ia'),
               'абвгдеёзийклмнопрстуфыэъь', 'abvgdeeziiklmnoprstufye'), 'y', 'i'),
               'i+', 'i', 'g') AS r
    FROM parts
), keyed AS (
    SELECT cust_id,
           max(r) FILTER (WHERE k = 1) AS last_key,
           max(r) FILTER (WHERE k = 2) AS first_key,
           max(r) FILTER (WHERE k = 3) AS middle_key
    FROM romanized
    GROUP BY cust_id
), named AS (
    SELECT cust_id, trim(last_key || ' ' || first_key || ' ' || middle_key) AS name_key
    FROM keyed
    WHERE last_key <> '' AND first_key <> ''
)
SELECT cust_id, name_key,
       min(cust_id) OVER (PARTITION BY name_key) AS duplicate_of,
       count(*) OVER (PARTITION BY name_key) AS group_size
FROM named
QUALIFY count(*) OVER (PARTITION BY name_key) > 1
