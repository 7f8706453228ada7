-- Holiday rows observed inside the sales period.
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
)
SELECT date, type, locale, locale_name, description, transferred FROM obs
