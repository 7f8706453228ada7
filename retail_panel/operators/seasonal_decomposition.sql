WITH daily AS (
    SELECT store_nbr, date, sum(sales)::DOUBLE AS sales_sum FROM train GROUP BY ALL HAVING sum(sales) IS NOT NULL
), quartiles AS (
    SELECT store_nbr, quantile_cont(sales_sum, 0.25) AS q1, quantile_cont(sales_sum, 0.75) AS q3 FROM daily GROUP BY store_nbr
), clipped AS (
    SELECT store_nbr, date, greatest(least(sales_sum, q3 + 1.5 * (q3 - q1)), q1 - 1.5 * (q3 - q1)) AS s
    FROM daily JOIN quartiles USING (store_nbr)
), trended AS (
    SELECT *, avg(s) OVER (PARTITION BY store_nbr ORDER BY date
                           RANGE BETWEEN INTERVAL 182 DAYS PRECEDING AND INTERVAL 182 DAYS FOLLOWING) AS trend FROM clipped
), by_month AS (
    SELECT *, avg(s - trend) OVER (PARTITION BY store_nbr, month(date)) AS month_effect FROM trended
), by_weekday AS (
    SELECT *, avg(s - trend - month_effect) OVER (PARTITION BY store_nbr, dayofweek(date)) AS weekday_effect FROM by_month
)
SELECT store_nbr, date, s AS sales_clipped, trend, month_effect, weekday_effect, s - trend - month_effect - weekday_effect AS remainder
FROM by_weekday
