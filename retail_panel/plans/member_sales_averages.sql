-- Daily sales and trailing means of the city with the most stores (ties by name).
WITH pick AS (
    SELECT city FROM stores WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1
),
d AS (
    SELECT p.city AS member, t.date, CAST(sum(t.sales) AS DECIMAL(20,3)) AS sales
    FROM train t JOIN stores s ON t.store_nbr = s.store_nbr JOIN pick p ON s.city = p.city
    GROUP BY p.city, t.date
)
SELECT member, date, sales,
       avg(sales) OVER (ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS weekly_avg,
       avg(sales) OVER (ORDER BY date RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS monthly_avg,
       avg(sales) OVER (ORDER BY date RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS quarterly_avg,
       avg(sales) OVER (ORDER BY date RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS yearly_avg
FROM d
