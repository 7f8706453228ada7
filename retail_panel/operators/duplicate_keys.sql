-- Key values occurring in more than one row, per uniqueness check.
WITH nat AS (
    SELECT * FROM holidays_events
    WHERE type <> 'Work Day' AND transferred = 'False' AND locale = 'National'
      AND date BETWEEN DATE '2013-01-01' AND DATE '2017-08-15'
)
SELECT 'train_id' AS check_name, CAST(id AS VARCHAR) AS key_value, count(*) AS n
FROM train WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'train_series_day', strftime(date, '%Y-%m-%d') || '|' || CAST(store_nbr AS VARCHAR) || '|' || family, count(*)
FROM train WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
GROUP BY date, store_nbr, family HAVING count(*) > 1
UNION ALL
SELECT 'transactions_store_day', strftime(date, '%Y-%m-%d') || '|' || CAST(store_nbr AS VARCHAR), count(*)
FROM store_transactions WHERE date IS NOT NULL AND store_nbr IS NOT NULL
GROUP BY date, store_nbr HAVING count(*) > 1
UNION ALL
SELECT 'oil_date', strftime(date, '%Y-%m-%d'), count(*) FROM oil_prices WHERE date IS NOT NULL
GROUP BY date HAVING count(*) > 1
UNION ALL
SELECT 'national_date', strftime(date, '%Y-%m-%d'), count(*) FROM nat WHERE date IS NOT NULL
GROUP BY date HAVING count(*) > 1
