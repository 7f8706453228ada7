-- Each store city's most populous gazetteer namesake in country XV.
WITH cities AS (SELECT DISTINCT city FROM stores WHERE city IS NOT NULL),
cand AS (
    SELECT c.city, p.place_id, p.lat, p.lng,
           row_number() OVER (PARTITION BY c.city ORDER BY p.population DESC NULLS LAST, p.place_id) AS rn
    FROM cities c JOIN places p
      ON lower(regexp_replace(p.name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.city, '^\s+|\s+$', '', 'g'))
     AND p.country_code = 'XV'
)
SELECT c.city, k.place_id, k.lat, k.lng FROM cities c LEFT JOIN cand k ON c.city = k.city AND k.rn = 1
