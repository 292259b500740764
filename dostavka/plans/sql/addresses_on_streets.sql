SELECT street || ', дом ' || house_number || ' кв ' || apartment AS address
FROM pd_locations
WHERE lower(street) LIKE '%красноармейская%' OR lower(street) LIKE '%кирова%'
