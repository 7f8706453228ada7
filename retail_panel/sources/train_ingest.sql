-- Valid sales lines, one per id; ids whose valid lines disagree are left out.
WITH v AS (
    SELECT DISTINCT * FROM train
    WHERE id IS NOT NULL AND date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
      AND sales IS NOT NULL AND onpromotion IS NOT NULL
)
SELECT * FROM v WHERE id IN (SELECT id FROM v GROUP BY id HAVING count(*) = 1)
