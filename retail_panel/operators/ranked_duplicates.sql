-- Observed national holidays on dates with more than one, numbered by type.
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
),
nat AS (SELECT * FROM obs WHERE locale = 'National'),
multi AS (SELECT date FROM nat GROUP BY date HAVING count(*) > 1)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY type, locale_name, description) AS INTEGER) AS rn,
       type, locale_name, description
FROM nat WHERE date IN (SELECT date FROM multi)
