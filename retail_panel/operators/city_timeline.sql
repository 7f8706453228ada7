-- First and last sales date per city, numbered by city with the null city first.
SELECT CAST(row_number() OVER (ORDER BY city NULLS FIRST) AS INTEGER) AS row_num,
       city, city_start_date, city_end_date
FROM (SELECT s.city, min(t.date) AS city_start_date, max(t.date) AS city_end_date
      FROM train t LEFT JOIN stores s ON t.store_nbr = s.store_nbr GROUP BY s.city)
