-- Store rows per (state, city).
SELECT state, city, count(*) AS store_count FROM stores GROUP BY state, city
