-- Naive, seasonal naive, mean and drift forecasts per store, fold and test day.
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
),
tr AS (
    SELECT g.store_nbr, f.fold, g.date, g.sales_sum AS v
    FROM grid g JOIN folds f ON g.store_nbr = f.store_nbr
    WHERE g.date <= f.cutoff AND g.sales_sum IS NOT NULL
),
summ AS (
    SELECT store_nbr, fold, max(date) AS last_date, arg_max(v, date) AS last_v,
           min(date) AS first_date, arg_min(v, date) AS first_v, avg(v) AS mean_v
    FROM tr GROUP BY store_nbr, fold
),
seas AS (SELECT store_nbr, fold, dayofweek(date) AS dow, arg_max(v, date) AS sv FROM tr GROUP BY ALL),
days AS (
    SELECT store_nbr, fold, CAST(unnest(generate_series(test_start, test_end, INTERVAL 1 DAY)) AS DATE) AS date,
           test_start FROM folds
),
fc AS (
    SELECT d.store_nbr, d.fold, m.model, d.date, CAST(d.date - d.test_start + 1 AS INTEGER) AS h,
           greatest(CASE m.model
               WHEN 'naive' THEN s.last_v
               WHEN 'seasonal_naive' THEN coalesce(z.sv, s.last_v)
               WHEN 'mean' THEN s.mean_v
               ELSE CASE WHEN s.last_date = s.first_date THEN s.last_v
                         ELSE s.last_v + (d.date - s.last_date) * (s.last_v - s.first_v) / (s.last_date - s.first_date) END
           END, 0.0) AS forecast
    FROM days d JOIN summ s ON d.store_nbr = s.store_nbr AND d.fold = s.fold
    LEFT JOIN seas z ON d.store_nbr = z.store_nbr AND d.fold = z.fold AND dayofweek(d.date) = z.dow
    CROSS JOIN (SELECT unnest(['naive', 'seasonal_naive', 'mean', 'drift']) AS model) m
)
SELECT * FROM fc
