-- Statistical profile of each column of the sales and transactions tables.
SELECT 'train' AS table_name, 'id' AS column_name, count(x) AS n, count(DISTINCT x) AS n_distinct,
       count_if(x = 0) AS n_zero, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(avg(power(x - m, 2)), 1.5) END AS skewness,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(avg(power(x - m, 2)), 2) - 3 END AS kurtosis
FROM (SELECT CAST(id AS DOUBLE) AS x, avg(CAST(id AS DOUBLE)) OVER () AS m FROM train) WHERE x IS NOT NULL
UNION ALL
SELECT 'train', 'date', count(date), count(DISTINCT date), CAST(NULL AS BIGINT), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM train
UNION ALL
SELECT 'train' AS table_name, 'store_nbr' AS column_name, count(x) AS n, count(DISTINCT x) AS n_distinct,
       count_if(x = 0) AS n_zero, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(avg(power(x - m, 2)), 1.5) END AS skewness,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(avg(power(x - m, 2)), 2) - 3 END AS kurtosis
FROM (SELECT CAST(store_nbr AS DOUBLE) AS x, avg(CAST(store_nbr AS DOUBLE)) OVER () AS m FROM train) WHERE x IS NOT NULL
UNION ALL
SELECT 'train', 'family', count(family), count(DISTINCT family), CAST(NULL AS BIGINT), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM train
UNION ALL
SELECT 'train' AS table_name, 'sales' AS column_name, count(x) AS n, count(DISTINCT x) AS n_distinct,
       count_if(x = 0) AS n_zero, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(avg(power(x - m, 2)), 1.5) END AS skewness,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(avg(power(x - m, 2)), 2) - 3 END AS kurtosis
FROM (SELECT CAST(sales AS DOUBLE) AS x, avg(CAST(sales AS DOUBLE)) OVER () AS m FROM train) WHERE x IS NOT NULL
UNION ALL
SELECT 'train' AS table_name, 'onpromotion' AS column_name, count(x) AS n, count(DISTINCT x) AS n_distinct,
       count_if(x = 0) AS n_zero, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(avg(power(x - m, 2)), 1.5) END AS skewness,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(avg(power(x - m, 2)), 2) - 3 END AS kurtosis
FROM (SELECT CAST(onpromotion AS DOUBLE) AS x, avg(CAST(onpromotion AS DOUBLE)) OVER () AS m FROM train) WHERE x IS NOT NULL
UNION ALL
SELECT 'store_transactions', 'date', count(date), count(DISTINCT date), CAST(NULL AS BIGINT), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM store_transactions
UNION ALL
SELECT 'store_transactions' AS table_name, 'store_nbr' AS column_name, count(x) AS n, count(DISTINCT x) AS n_distinct,
       count_if(x = 0) AS n_zero, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(avg(power(x - m, 2)), 1.5) END AS skewness,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(avg(power(x - m, 2)), 2) - 3 END AS kurtosis
FROM (SELECT CAST(store_nbr AS DOUBLE) AS x, avg(CAST(store_nbr AS DOUBLE)) OVER () AS m FROM store_transactions) WHERE x IS NOT NULL
UNION ALL
SELECT 'store_transactions' AS table_name, 'transactions' AS column_name, count(x) AS n, count(DISTINCT x) AS n_distinct,
       count_if(x = 0) AS n_zero, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 3)) / power(avg(power(x - m, 2)), 1.5) END AS skewness,
       CASE WHEN avg(power(x - m, 2)) = 0 THEN NULL ELSE avg(power(x - m, 4)) / power(avg(power(x - m, 2)), 2) - 3 END AS kurtosis
FROM (SELECT CAST(transactions AS DOUBLE) AS x, avg(CAST(transactions AS DOUBLE)) OVER () AS m FROM store_transactions) WHERE x IS NOT NULL
