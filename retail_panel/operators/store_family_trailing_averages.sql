-- Trailing means of every store and family series, the current day left out.
WITH d AS (
    SELECT store_nbr, family, date, CAST(sum(sales) AS DECIMAL(20,3)) AS sales FROM train GROUP BY ALL
)
SELECT store_nbr, family, date, sales,
       avg(sales) OVER (PARTITION BY store_nbr, family ORDER BY date
           RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS weekly_avg,
       avg(sales) OVER (PARTITION BY store_nbr, family ORDER BY date
           RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS monthly_avg,
       avg(sales) OVER (PARTITION BY store_nbr, family ORDER BY date
           RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS quarterly_avg,
       avg(sales) OVER (PARTITION BY store_nbr, family ORDER BY date
           RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS yearly_avg
FROM d
