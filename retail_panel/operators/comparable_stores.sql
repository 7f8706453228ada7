WITH daily AS (
    SELECT store_nbr, date, CAST(sum(sales) AS DOUBLE) AS sales_sum
    FROM train GROUP BY store_nbr, date HAVING sum(sales) IS NOT NULL
),
pairs AS (
    SELECT a.store_nbr, b.store_nbr AS similar_store, round(corr(a.sales_sum, b.sales_sum), 6) AS correlation, count(*) AS shared_days
    FROM daily a JOIN daily b ON a.date = b.date AND a.store_nbr <> b.store_nbr
    GROUP BY a.store_nbr, b.store_nbr
    HAVING count(*) >= 365 AND min(a.sales_sum) < max(a.sales_sum) AND min(b.sales_sum) < max(b.sales_sum)
)
SELECT store_nbr, CAST(row_number() OVER (PARTITION BY store_nbr ORDER BY correlation DESC, similar_store) AS INTEGER) AS rank,
       similar_store, correlation, shared_days
FROM pairs
QUALIFY rank <= 10
