-- Place-days a name-only holiday match would wrongly flag.
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
),
loc AS (SELECT date, locale_name AS place FROM obs WHERE locale = 'Local'),
reg AS (SELECT date, locale_name AS place FROM obs WHERE locale = 'Regional')
SELECT DISTINCT l.date, 'state' AS place_level, l.place FROM loc l
WHERE l.place IN (SELECT state FROM stores)
  AND NOT EXISTS (SELECT 1 FROM reg r WHERE r.date = l.date AND r.place = l.place)
UNION
SELECT DISTINCT r.date, 'city', r.place FROM reg r
WHERE r.place IN (SELECT city FROM stores)
  AND NOT EXISTS (SELECT 1 FROM loc l WHERE l.date = r.date AND l.place = r.place)
