-- RMSLE per store and family of the log-mean forecast, recent days weighing more, on the last 16 days of history.
WITH h AS (SELECT max(date) - 16 AS cut FROM train),
e AS (SELECT max(date) AS hist_end FROM train, h WHERE date <= cut),
hist AS (
    SELECT store_nbr, family, sum(w * ln(1 + greatest(coalesce(s, 0), 0))) / sum(w) AS level FROM (
        SELECT store_nbr, family, date, CAST(sum(sales) AS DOUBLE) AS s,
               power(0.5, (any_value(hist_end) - date) / 240.0) AS w FROM train, h, e
        WHERE date <= cut GROUP BY store_nbr, family, date)
    GROUP BY store_nbr, family
),
held AS (
    SELECT store_nbr, family, date, greatest(coalesce(CAST(sum(sales) AS DOUBLE), 0), 0) AS actual
    FROM train, h WHERE date > cut GROUP BY store_nbr, family, date
)
SELECT held.store_nbr, held.family, count(*) AS n_days,
       sqrt(avg(power(coalesce(hist.level, 0) - ln(1 + actual), 2))) AS rmsle
FROM held LEFT JOIN hist ON held.store_nbr = hist.store_nbr AND held.family = hist.family
GROUP BY held.store_nbr, held.family
