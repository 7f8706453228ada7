-- Observed holiday dates per scope and place against the dates flagged on sales lines.
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
),
cal AS (
    SELECT DISTINCT locale AS scope, CASE WHEN locale = 'National' THEN NULL ELSE locale_name END AS place, date
    FROM obs WHERE locale IN ('Local', 'Regional', 'National')
),
days AS (
    SELECT DISTINCT t.date, s.city, s.state FROM train t LEFT JOIN stores s ON t.store_nbr = s.store_nbr
),
flagged AS (
    SELECT c.scope, c.place, count(DISTINCT c.date) AS flagged_days
    FROM cal c
    WHERE (c.scope = 'Local' AND EXISTS (SELECT 1 FROM days d WHERE d.date = c.date AND d.city = c.place))
       OR (c.scope = 'Regional' AND EXISTS (SELECT 1 FROM days d WHERE d.date = c.date AND d.state = c.place))
       OR (c.scope = 'National' AND EXISTS (SELECT 1 FROM days d WHERE d.date = c.date))
    GROUP BY c.scope, c.place
),
calendar AS (SELECT scope, place, count(*) AS calendar_days FROM cal GROUP BY scope, place)
SELECT k.scope, k.place, k.calendar_days, CAST(coalesce(f.flagged_days, 0) AS BIGINT) AS flagged_days,
       k.calendar_days - CAST(coalesce(f.flagged_days, 0) AS BIGINT) AS unmatched_days
FROM calendar k LEFT JOIN flagged f ON k.scope = f.scope AND k.place IS NOT DISTINCT FROM f.place
