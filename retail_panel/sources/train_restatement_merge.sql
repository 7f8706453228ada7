-- Highest-id line per (date, store, family) among lines with a sales value.
SELECT id, date, store_nbr, family, sales, onpromotion FROM (
    SELECT *, row_number() OVER (PARTITION BY date, store_nbr, family ORDER BY id DESC) AS rn
    FROM (SELECT DISTINCT * FROM train WHERE sales IS NOT NULL))
WHERE rn = 1
