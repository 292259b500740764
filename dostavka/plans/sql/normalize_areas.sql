WITH v2_areas AS (
    SELECT row_number() OVER (ORDER BY area) AS area_id, area AS area_name
    FROM (SELECT DISTINCT area FROM pd_locations WHERE area IS NOT NULL)
),
v2_locations AS (
    SELECT l.location_id, l.street, l.house_number, l.apartment,
           CAST(a.area_id AS VARCHAR) AS area_id
    FROM pd_locations l LEFT JOIN v2_areas a ON a.area_name = l.area
)
SELECT * FROM v2_locations
