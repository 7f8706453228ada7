-- Gaps filled with the store's median sales and mean promotions and transactions.
WITH daily AS (
    SELECT t.store_nbr, t.date, t.sales_sum, t.onpromotion_sum, CAST(x.n AS BIGINT) AS transactions_sum
    FROM (SELECT store_nbr, date, CAST(sum(sales) AS DOUBLE) AS sales_sum,
                 CAST(sum(onpromotion) AS BIGINT) AS onpromotion_sum
          FROM train GROUP BY store_nbr, date) t
    LEFT JOIN (SELECT date, store_nbr, max(transactions) AS n FROM store_transactions GROUP BY date, store_nbr) x
      ON t.store_nbr = x.store_nbr AND t.date = x.date
),
grid AS (
    SELECT g.store_nbr, g.date, d.sales_sum, d.onpromotion_sum, d.transactions_sum, d.store_nbr IS NULL AS is_filled
    FROM (SELECT store_nbr, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
          FROM daily GROUP BY store_nbr) g
    LEFT JOIN daily d ON g.store_nbr = d.store_nbr AND g.date = d.date
),
st AS (SELECT store_nbr, median(sales_sum) AS ms, avg(onpromotion_sum) AS mp, avg(transactions_sum) AS mt FROM grid GROUP BY store_nbr)
SELECT g.store_nbr, g.date, coalesce(g.sales_sum, st.ms) AS sales_sum, coalesce(CAST(g.onpromotion_sum AS DOUBLE), st.mp) AS onpromotion_sum,
       coalesce(CAST(g.transactions_sum AS DOUBLE), st.mt) AS transactions_sum, g.is_filled
FROM grid g JOIN st ON g.store_nbr = st.store_nbr
