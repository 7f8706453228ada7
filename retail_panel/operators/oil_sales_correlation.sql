-- Correlation of daily sales with the oil price, nationally and per state.
WITH j AS (SELECT t.date, t.sales, s.state FROM train t LEFT JOIN stores s ON t.store_nbr = s.store_nbr),
d AS (
    SELECT CAST(NULL AS VARCHAR) AS state, date, sum(sales) AS sales FROM j GROUP BY date
    UNION ALL
    SELECT state, date, sum(sales) FROM j WHERE state IS NOT NULL GROUP BY state, date
),
p AS (SELECT date, max(dcoilwtico) AS price FROM oil_prices GROUP BY date),
x AS (SELECT d.state, CAST(d.sales AS DOUBLE) AS s, p.price FROM d LEFT JOIN p ON d.date = p.date)
SELECT state, count_if(s IS NOT NULL AND price IS NOT NULL) AS n_days,
       CASE WHEN count_if(s IS NOT NULL AND price IS NOT NULL) < 2
              OR stddev_samp(CASE WHEN price IS NOT NULL THEN s END) = 0
              OR stddev_samp(CASE WHEN s IS NOT NULL THEN price END) = 0 THEN NULL
            ELSE corr(s, price) END AS pearson
FROM x GROUP BY state
