WITH spaced AS (
    SELECT location_id,
        trim(regexp_replace(lower(street), '[\s\x{00A0}]+', ' ', 'g')) AS street,
        trim(regexp_replace(lower(house_number), '[\s\x{00A0}]+', ' ', 'g')) AS house,
        coalesce(trim(regexp_replace(lower(apartment), '[\s\x{00A0}]+', ' ', 'g')), '') AS flat
    FROM pd_locations
), folded AS (
    SELECT location_id, regexp_replace(street, '^ул\. ?', '') AS street, house, flat FROM spaced
), kept AS (
    SELECT location_id,
        CASE WHEN street <> '' AND house <> ''
            THEN min(location_id) OVER (PARTITION BY street, house, flat)
            ELSE location_id END AS kept_location_id
    FROM folded
), counted AS (
    SELECT k.kept_location_id, count(*) AS orders
    FROM pd_orders o JOIN kept k ON k.location_id = o.location_id
    GROUP BY k.kept_location_id
)
SELECT k.location_id, k.kept_location_id,
    CASE WHEN k.location_id = k.kept_location_id THEN coalesce(c.orders, 0) ELSE 0 END AS orders
FROM kept k LEFT JOIN counted c ON c.kept_location_id = k.kept_location_id
