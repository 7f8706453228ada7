WITH closed AS (
    SELECT DISTINCT store_nbr, date FROM store_transactions WHERE transactions = 0
), numbered AS (
    SELECT c.*, (SELECT count(DISTINCT t.date) FROM store_transactions t
                 WHERE t.store_nbr = c.store_nbr AND t.date < c.date AND t.transactions <> 0) AS period
    FROM closed c
), observed AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False' AND date BETWEEN '2013-01-01' AND '2017-08-15'
), marked AS (
    SELECT n.*,
        EXISTS (FROM observed o WHERE o.date = n.date AND (o.locale = 'National' OR (o.locale = 'Regional' AND o.locale_name = s.state)
                                                           OR (o.locale = 'Local' AND o.locale_name = s.city))) AS holiday,
        EXISTS (FROM train t WHERE t.store_nbr = n.store_nbr AND t.date = n.date AND t.sales > 0) AS sold
    FROM numbered n LEFT JOIN stores s USING (store_nbr)
)
SELECT store_nbr, min(date) AS start_date, max(date) AS end_date, count(*) AS closed_days,
    max(date) - min(date) + 1 - count(*) AS unknown_days, count(*) FILTER (holiday) AS holiday_days, count(*) FILTER (sold) AS selling_days
FROM marked GROUP BY store_nbr, period
