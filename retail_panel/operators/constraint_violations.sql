-- Rows breaking the not-null constraints and the primary key on id.
SELECT 'not_null' AS rule, 'id' AS column_name, count(*) - count(id) AS violations FROM train
UNION ALL
SELECT 'not_null' AS rule, 'date' AS column_name, count(*) - count(date) AS violations FROM train
UNION ALL
SELECT 'not_null' AS rule, 'store_nbr' AS column_name, count(*) - count(store_nbr) AS violations FROM train
UNION ALL
SELECT 'not_null' AS rule, 'family' AS column_name, count(*) - count(family) AS violations FROM train
UNION ALL
SELECT 'not_null' AS rule, 'sales' AS column_name, count(*) - count(sales) AS violations FROM train
UNION ALL
SELECT 'not_null' AS rule, 'onpromotion' AS column_name, count(*) - count(onpromotion) AS violations FROM train
UNION ALL
SELECT 'primary_key', 'id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT id, count(*) AS n FROM train WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
