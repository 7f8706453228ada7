-- Spread of each store's daily ticket counts, closed days and closed holidays.
WITH obs AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
),
r AS (SELECT DISTINCT store_nbr, date, transactions FROM store_transactions),
q AS (SELECT store_nbr, quantile_cont(transactions, 0.25) AS q1, quantile_cont(transactions, 0.75) AS q3
      FROM r GROUP BY store_nbr),
z AS (
    SELECT DISTINCT r.store_nbr, r.date, s.city, s.state FROM r LEFT JOIN stores s ON r.store_nbr = s.store_nbr
    WHERE r.transactions = 0
),
zc AS (
    SELECT store_nbr, count(*) AS zero_days,
           count_if(EXISTS (SELECT 1 FROM obs o WHERE o.date = z.date AND (
               o.locale = 'National' OR (o.locale = 'Regional' AND o.locale_name = z.state)
               OR (o.locale = 'Local' AND o.locale_name = z.city)))) AS holiday_zero_days
    FROM z GROUP BY store_nbr
),
nd AS (SELECT store_nbr, count(DISTINCT date) AS null_days FROM r WHERE transactions IS NULL GROUP BY store_nbr),
rep AS (
    SELECT a.store_nbr, q.q1, q.q3, q.q3 - q.q1 AS iqr, coalesce(zc.zero_days, 0) AS zero_days,
           coalesce(zc.holiday_zero_days, 0) AS holiday_zero_days, coalesce(nd.null_days, 0) AS null_days
    FROM (SELECT DISTINCT store_nbr FROM r) a
    LEFT JOIN q ON a.store_nbr = q.store_nbr LEFT JOIN zc ON a.store_nbr = zc.store_nbr
    LEFT JOIN nd ON a.store_nbr = nd.store_nbr
)
SELECT store_nbr, q1, q3, iqr, CAST(zero_days AS BIGINT) AS zero_days, CAST(holiday_zero_days AS BIGINT) AS holiday_zero_days,
       CAST(null_days AS BIGINT) AS null_days,
       CAST(row_number() OVER (ORDER BY iqr DESC NULLS LAST, store_nbr) AS INTEGER) AS spread_rank
FROM rep
