-- One label per city and day: distinct observed local types, sorted, comma-joined.
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
)
SELECT date, locale_name, array_to_string(list_sort(list_distinct(list(type))), ',') AS hols_type
FROM obs WHERE locale = 'Local' GROUP BY date, locale_name
