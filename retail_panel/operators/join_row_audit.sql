-- Rows a plain left join of the sales lines would produce at each enrichment step.
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
),
j AS (SELECT t.date, t.store_nbr, s.city, s.state FROM train t LEFT JOIN stores s ON t.store_nbr = s.store_nbr),
n AS (SELECT count(*) AS c FROM train)
SELECT step, rows_before, rows_after, rows_after - rows_before AS added_rows FROM (
SELECT 'stores' AS step, (SELECT c FROM n) AS rows_before,
       (SELECT count(*) FROM train t LEFT JOIN stores s ON t.store_nbr = s.store_nbr) AS rows_after
UNION ALL
SELECT 'city_holidays', (SELECT c FROM n),
       (SELECT count(*) FROM j LEFT JOIN (SELECT * FROM obs WHERE locale = 'Local') h
          ON j.date = h.date AND j.city = h.locale_name)
UNION ALL
SELECT 'state_holidays', (SELECT c FROM n),
       (SELECT count(*) FROM j LEFT JOIN (SELECT DISTINCT date, locale_name, type FROM obs WHERE locale = 'Regional') h
          ON j.date = h.date AND j.state = h.locale_name)
UNION ALL
SELECT 'national_holidays', (SELECT c FROM n),
       (SELECT count(*) FROM train t LEFT JOIN (SELECT * FROM obs WHERE locale = 'National') h ON t.date = h.date)
UNION ALL
SELECT 'oil', (SELECT c FROM n), (SELECT count(*) FROM train t LEFT JOIN oil_prices o ON t.date = o.date)
UNION ALL
SELECT 'transactions', (SELECT c FROM n),
       (SELECT count(*) FROM train t LEFT JOIN store_transactions x ON t.date = x.date AND t.store_nbr = x.store_nbr)
)
