-- Distinct families with rows, per store.
SELECT store_nbr, count(DISTINCT family) AS family_count FROM train GROUP BY store_nbr
