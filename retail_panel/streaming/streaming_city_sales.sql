-- Daily sales per city of the store list, maintained from the stream.
SELECT s.city, t.date, CAST(sum(t.sales) AS DECIMAL(20,3)) AS sales
FROM train t JOIN stores s ON t.store_nbr = s.store_nbr
GROUP BY s.city, t.date
