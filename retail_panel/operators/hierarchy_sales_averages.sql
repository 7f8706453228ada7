-- Daily sales per country, state and city with trailing means that leave out the current day.
WITH j AS (
    SELECT t.date, t.sales, s.state, s.city FROM train t LEFT JOIN stores s ON t.store_nbr = s.store_nbr
),
d AS (
    SELECT 'country' AS level, CAST(NULL AS VARCHAR) AS member, date,
           CAST(sum(sales) AS DECIMAL(20,3)) AS sales FROM j GROUP BY date
    UNION ALL
    SELECT 'state', state, date, CAST(sum(sales) AS DECIMAL(20,3)) FROM j
    WHERE state IS NOT NULL GROUP BY state, date
    UNION ALL
    SELECT 'city', city, date, CAST(sum(sales) AS DECIMAL(20,3)) FROM j
    WHERE city IS NOT NULL GROUP BY city, date
)
SELECT level, member, date, sales,
       avg(sales) OVER (PARTITION BY level, member ORDER BY date
           RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS weekly_avg,
       avg(sales) OVER (PARTITION BY level, member ORDER BY date
           RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS monthly_avg,
       avg(sales) OVER (PARTITION BY level, member ORDER BY date
           RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS quarterly_avg,
       avg(sales) OVER (PARTITION BY level, member ORDER BY date
           RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS yearly_avg
FROM d
