-- Three expanding-window folds per store with a 28-day horizon.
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
folds AS (
    SELECT store_nbr, fold, cutoff, train_start, cutoff AS train_end, cutoff + 1 AS test_start,
           cutoff + 28 AS test_end, CAST(cutoff - train_start + 1 AS INTEGER) AS train_days
    FROM (SELECT store_nbr, CAST(k AS INTEGER) AS fold, min(date) AS train_start,
                 max(date) - CAST(28 * k AS INTEGER) AS cutoff
          FROM grid, (SELECT unnest([1, 2, 3]) AS k) GROUP BY store_nbr, k)
    WHERE cutoff - train_start + 1 >= 28
)
SELECT * FROM folds
