-- Calendar attributes of each distinct sales date.
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day_of_month, dayname(date) AS weekday_name
FROM (SELECT DISTINCT date FROM train)
