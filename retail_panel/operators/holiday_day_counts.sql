-- Distinct observed holiday dates per scope and place, numbered.
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
)
SELECT CAST(row_number() OVER (ORDER BY locale, locale_name) AS INTEGER) AS row_num,
       locale, locale_name, num_hols
FROM (SELECT locale, locale_name, count(DISTINCT date) AS num_hols FROM obs GROUP BY locale, locale_name)
