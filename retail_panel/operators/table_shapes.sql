-- Rows, columns, distinct rows and exact repeats per table.
SELECT *, n_rows - n_distinct_rows AS repeated_rows FROM (
SELECT 'train' AS table_name, (SELECT count(*) FROM train) AS n_rows, CAST(6 AS INTEGER) AS n_columns, (SELECT count(*) FROM (SELECT DISTINCT * FROM train)) AS n_distinct_rows
UNION ALL
SELECT 'stores' AS table_name, (SELECT count(*) FROM stores) AS n_rows, CAST(5 AS INTEGER) AS n_columns, (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS n_distinct_rows
UNION ALL
SELECT 'store_transactions' AS table_name, (SELECT count(*) FROM store_transactions) AS n_rows, CAST(3 AS INTEGER) AS n_columns, (SELECT count(*) FROM (SELECT DISTINCT * FROM store_transactions)) AS n_distinct_rows
UNION ALL
SELECT 'oil_prices' AS table_name, (SELECT count(*) FROM oil_prices) AS n_rows, CAST(2 AS INTEGER) AS n_columns, (SELECT count(*) FROM (SELECT DISTINCT * FROM oil_prices)) AS n_distinct_rows
UNION ALL
SELECT 'holidays_events' AS table_name, (SELECT count(*) FROM holidays_events) AS n_rows, CAST(6 AS INTEGER) AS n_columns, (SELECT count(*) FROM (SELECT DISTINCT * FROM holidays_events)) AS n_distinct_rows
UNION ALL
SELECT 'forecast_requests' AS table_name, (SELECT count(*) FROM forecast_requests) AS n_rows, CAST(5 AS INTEGER) AS n_columns, (SELECT count(*) FROM (SELECT DISTINCT * FROM forecast_requests)) AS n_distinct_rows
UNION ALL
SELECT 'places' AS table_name, (SELECT count(*) FROM places) AS n_rows, CAST(6 AS INTEGER) AS n_columns, (SELECT count(*) FROM (SELECT DISTINCT * FROM places)) AS n_distinct_rows
)
