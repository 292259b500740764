WITH people AS (
    SELECT trim(regexp_replace(lower(concat_ws(' ', name, last_name, patronymic)), '[\s\p{Z}]+', ' ', 'g')) AS full_name
    FROM pd_customers
    WHERE regexp_replace(name, '[\s\p{Z}]', '', 'g') <> '' AND regexp_replace(last_name, '[\s\p{Z}]', '', 'g') <> ''
), names AS (
    SELECT full_name, string_split(full_name, '') AS letters, count(*) AS customers FROM people GROUP BY ALL
), pairs AS (
    SELECT a.full_name AS name_a, b.full_name AS name_b, a.customers AS customers_a, b.customers AS customers_b,
           a.letters AS x, b.letters AS y,
           list_count(list_transform(range(1, len(x) + 1), lambda i: CASE WHEN x[i] <> y[i] THEN i END)) AS unequal,
           list_min(list_transform(range(1, len(x) + 1), lambda i: CASE WHEN x[i] <> y[i] THEN i END)) AS first
    FROM names a JOIN names b ON a.full_name < b.full_name AND abs(length(a.full_name) - length(b.full_name)) <= 1
)
SELECT name_a, name_b, customers_a, customers_b FROM pairs
WHERE CASE
    WHEN len(x) = len(y) THEN unequal = 1 OR (unequal = 2 AND x[first] = y[first + 1] AND x[first + 1] = y[first])
    WHEN len(x) > len(y) THEN len(list_filter(range(1, len(x) + 1), lambda i: x[:i - 1] || x[i + 1:] = y)) > 0
    ELSE len(list_filter(range(1, len(y) + 1), lambda i: y[:i - 1] || y[i + 1:] = x)) > 0 END
