-- Distinct observed regional (date, state, type).
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
)
SELECT DISTINCT date, locale_name, type FROM obs WHERE locale = 'Regional'
