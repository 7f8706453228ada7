-- One row per distinct valid id (valid lines sharing an id are equal in this source).
SELECT id, date, store_nbr, family, sales, onpromotion FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY date, store_nbr, family, sales, onpromotion) AS rn
    FROM train
    WHERE id IS NOT NULL AND date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
      AND sales IS NOT NULL AND onpromotion IS NOT NULL)
WHERE rn = 1
