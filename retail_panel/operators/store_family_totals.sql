-- Row count, sums and means of sales and promotions per store and family.
SELECT store_nbr, family, count(*) AS n_rows,
       CAST(sum(sales) AS DECIMAL(20,3)) AS sales_sum, avg(sales) AS sales_mean,
       CAST(sum(onpromotion) AS BIGINT) AS onpromotion_sum, avg(onpromotion) AS onpromotion_mean
FROM train GROUP BY store_nbr, family
