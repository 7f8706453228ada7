-- First observed national holiday per date by name, then type.
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
)
SELECT date, locale_name, type FROM (
    SELECT date, locale_name, type,
           row_number() OVER (PARTITION BY date ORDER BY locale_name, type) AS rn
    FROM obs WHERE locale = 'National')
WHERE rn = 1
