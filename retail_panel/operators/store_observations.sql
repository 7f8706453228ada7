-- Sales rows per listed (city, store); unlisted stores form one null group.
SELECT CAST(row_number() OVER (ORDER BY city NULLS FIRST, store_nbr NULLS FIRST) AS INTEGER) AS row_num,
       city, store_nbr, time_points
FROM (SELECT s.city, s.store_nbr, count(*) AS time_points
      FROM train t LEFT JOIN stores s ON t.store_nbr = s.store_nbr GROUP BY s.city, s.store_nbr)
