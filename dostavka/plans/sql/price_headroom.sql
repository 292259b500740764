WITH p AS (
    SELECT product_name, price,
           CASE WHEN price > 0 THEN CAST(price * 100 AS HUGEINT) END AS c,
           CASE WHEN price > 0 THEN CAST(round(pow(10, floor(log10(price)) + 2)) AS HUGEINT) END AS mc
    FROM pd_products
),
h AS (SELECT *, mc - 1 - c % mc AS hc FROM p)
SELECT product_name, price,
       CAST(CAST((2000 * hc * mc + 100 * c) // (200 * c) AS DECIMAL(38,0)) * 0.001
            AS DECIMAL(38,3)) AS rise_pct,
       CAST(CAST(hc AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS rise_exact,
       CAST(hc // 100 AS BIGINT) AS rise_whole
FROM h
