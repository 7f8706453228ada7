-- Sales rows per store, most frequent first.
SELECT store_nbr, count(*) AS count FROM train WHERE store_nbr IS NOT NULL
GROUP BY store_nbr ORDER BY count DESC, store_nbr
