-- Catalogue families without any row, per store.
WITH cat AS (SELECT list_sort(list_distinct(list(family))) AS fams FROM train),
sold AS (SELECT store_nbr, list_distinct(list(family)) AS fams FROM train GROUP BY store_nbr)
SELECT s.store_nbr,
       list_sort(list_filter(c.fams, lambda f: NOT list_contains(s.fams, f))) AS family_not_sold
FROM sold s, cat c
