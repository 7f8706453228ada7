-- Sorted distinct families with rows, per store.
SELECT store_nbr, list_sort(list_distinct(list(family))) AS family_sold FROM train GROUP BY store_nbr
