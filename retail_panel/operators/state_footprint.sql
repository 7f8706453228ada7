-- Distinct cities and store rows per state, numbered by state.
SELECT CAST(row_number() OVER (ORDER BY state) AS INTEGER) AS row_num, state, city_count, store_count
FROM (SELECT state, count(DISTINCT city) AS city_count, count(*) AS store_count FROM stores GROUP BY state)
