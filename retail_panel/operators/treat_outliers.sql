-- Each store's daily sales flagged and clipped at its Tukey fences.
WITH daily AS (
    SELECT t.store_nbr, t.date, t.sales_sum, t.onpromotion_sum, CAST(x.n AS BIGINT) AS transactions_sum
    FROM (SELECT store_nbr, date, CAST(sum(sales) AS DOUBLE) AS sales_sum,
                 CAST(sum(onpromotion) AS BIGINT) AS onpromotion_sum
          FROM train GROUP BY store_nbr, date) t
    LEFT JOIN (SELECT date, store_nbr, max(transactions) AS n FROM store_transactions GROUP BY date, store_nbr) x
      ON t.store_nbr = x.store_nbr AND t.date = x.date
),
q AS (SELECT store_nbr, quantile_cont(sales_sum, 0.25) AS q1, quantile_cont(sales_sum, 0.75) AS q3 FROM daily GROUP BY store_nbr),
f AS (SELECT store_nbr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT d.store_nbr, d.date, d.sales_sum,
       CASE WHEN d.sales_sum IS NULL THEN NULL ELSE d.sales_sum < f.lo OR d.sales_sum > f.hi END AS is_outlier,
       CASE WHEN d.sales_sum IS NULL THEN NULL WHEN d.sales_sum < f.lo THEN f.lo WHEN d.sales_sum > f.hi THEN f.hi ELSE d.sales_sum END AS sales_clipped
FROM daily d LEFT JOIN f ON d.store_nbr = f.store_nbr
