-- Enriched sales lines with tidied holiday labels.
WITH w AS (
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
),
city_l AS (
    SELECT date, locale_name, array_to_string(list_sort(list_distinct(list(type))), ',') AS t
    FROM obs WHERE locale = 'Local' GROUP BY date, locale_name
),
state_l AS (
    SELECT date, locale_name, array_to_string(list_sort(list_distinct(list(type))), ',') AS t
    FROM obs WHERE locale = 'Regional' GROUP BY date, locale_name
),
nat AS (
    SELECT date, type AS t FROM (
        SELECT date, type, row_number() OVER (PARTITION BY date ORDER BY locale_name, type) AS rn
        FROM obs WHERE locale = 'National') WHERE rn = 1
),
oil AS (SELECT date, max(dcoilwtico) AS p FROM oil_prices GROUP BY date),
tx AS (SELECT date, store_nbr, max(transactions) AS n FROM store_transactions GROUP BY date, store_nbr)
SELECT tr.id, tr.date, tr.store_nbr, tr.family, tr.sales, tr.onpromotion,
       s.city, s.state,
       c.t AS city_hols_type, CASE WHEN c.t IS NULL THEN 'No' ELSE 'Yes' END AS city_hols,
       r.t AS state_hols_type, CASE WHEN r.t IS NULL THEN 'No' ELSE 'Yes' END AS state_hols,
       n.t AS nation_hols_type, CASE WHEN n.t IS NULL THEN 'No' ELSE 'Yes' END AS nation_hols,
       o.p AS oil_price, s.type, s.cluster, x.n AS transactions
FROM train tr
LEFT JOIN stores s ON tr.store_nbr = s.store_nbr
LEFT JOIN city_l c ON tr.date = c.date AND s.city = c.locale_name
LEFT JOIN state_l r ON tr.date = r.date AND s.state = r.locale_name
LEFT JOIN nat n ON tr.date = n.date
LEFT JOIN oil o ON tr.date = o.date
LEFT JOIN tx x ON tr.date = x.date AND tr.store_nbr = x.store_nbr
)
SELECT id, date, store_nbr, family, sales, onpromotion, city, state,
       coalesce(replace(city_hols_type, 'Additional,Transfer', 'Additional'), 'NotHoliday') AS city_hols_type, city_hols,
       coalesce(state_hols_type, 'NotHoliday') AS state_hols_type, state_hols,
       coalesce(nation_hols_type, 'NotHoliday') AS nation_hols_type, nation_hols,
       oil_price, type, cluster, transactions
FROM w
