WITH spellings AS (
    SELECT area, count(*) AS locations,
           trim(regexp_replace(lower(trim(translate(area, 'aceopxyABCEHKMOPTX', 'асеорхуАВСЕНКМОРТХ'))),
                               '\s*(р-н|район)\.?$', '')) AS normalized_area
    FROM pd_locations
    WHERE area IS NOT NULL
    GROUP BY area
)
SELECT normalized_area, area, locations,
       count(*) OVER (PARTITION BY normalized_area) AS variants
FROM spellings
