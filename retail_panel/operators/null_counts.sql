-- Type, null count and non-null count of every column.
SELECT 'train' AS table_name, 'id' AS column_name, 'bigint' AS data_type, count(*) - count(id) AS null_count, count(id) AS non_null_count FROM train
UNION ALL
SELECT 'train' AS table_name, 'date' AS column_name, 'date' AS data_type, count(*) - count(date) AS null_count, count(date) AS non_null_count FROM train
UNION ALL
SELECT 'train' AS table_name, 'store_nbr' AS column_name, 'bigint' AS data_type, count(*) - count(store_nbr) AS null_count, count(store_nbr) AS non_null_count FROM train
UNION ALL
SELECT 'train' AS table_name, 'family' AS column_name, 'string' AS data_type, count(*) - count(family) AS null_count, count(family) AS non_null_count FROM train
UNION ALL
SELECT 'train' AS table_name, 'sales' AS column_name, 'decimal(10,3)' AS data_type, count(*) - count(sales) AS null_count, count(sales) AS non_null_count FROM train
UNION ALL
SELECT 'train' AS table_name, 'onpromotion' AS column_name, 'int' AS data_type, count(*) - count(onpromotion) AS null_count, count(onpromotion) AS non_null_count FROM train
UNION ALL
SELECT 'stores' AS table_name, 'store_nbr' AS column_name, 'bigint' AS data_type, count(*) - count(store_nbr) AS null_count, count(store_nbr) AS non_null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'city' AS column_name, 'string' AS data_type, count(*) - count(city) AS null_count, count(city) AS non_null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'state' AS column_name, 'string' AS data_type, count(*) - count(state) AS null_count, count(state) AS non_null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'type' AS column_name, 'string' AS data_type, count(*) - count(type) AS null_count, count(type) AS non_null_count FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'cluster' AS column_name, 'int' AS data_type, count(*) - count(cluster) AS null_count, count(cluster) AS non_null_count FROM stores
UNION ALL
SELECT 'store_transactions' AS table_name, 'date' AS column_name, 'date' AS data_type, count(*) - count(date) AS null_count, count(date) AS non_null_count FROM store_transactions
UNION ALL
SELECT 'store_transactions' AS table_name, 'store_nbr' AS column_name, 'bigint' AS data_type, count(*) - count(store_nbr) AS null_count, count(store_nbr) AS non_null_count FROM store_transactions
UNION ALL
SELECT 'store_transactions' AS table_name, 'transactions' AS column_name, 'int' AS data_type, count(*) - count(transactions) AS null_count, count(transactions) AS non_null_count FROM store_transactions
UNION ALL
SELECT 'oil_prices' AS table_name, 'date' AS column_name, 'date' AS data_type, count(*) - count(date) AS null_count, count(date) AS non_null_count FROM oil_prices
UNION ALL
SELECT 'oil_prices' AS table_name, 'dcoilwtico' AS column_name, 'double' AS data_type, count(*) - count(dcoilwtico) AS null_count, count(dcoilwtico) AS non_null_count FROM oil_prices
UNION ALL
SELECT 'holidays_events' AS table_name, 'date' AS column_name, 'date' AS data_type, count(*) - count(date) AS null_count, count(date) AS non_null_count FROM holidays_events
UNION ALL
SELECT 'holidays_events' AS table_name, 'type' AS column_name, 'string' AS data_type, count(*) - count(type) AS null_count, count(type) AS non_null_count FROM holidays_events
UNION ALL
SELECT 'holidays_events' AS table_name, 'locale' AS column_name, 'string' AS data_type, count(*) - count(locale) AS null_count, count(locale) AS non_null_count FROM holidays_events
UNION ALL
SELECT 'holidays_events' AS table_name, 'locale_name' AS column_name, 'string' AS data_type, count(*) - count(locale_name) AS null_count, count(locale_name) AS non_null_count FROM holidays_events
UNION ALL
SELECT 'holidays_events' AS table_name, 'description' AS column_name, 'string' AS data_type, count(*) - count(description) AS null_count, count(description) AS non_null_count FROM holidays_events
UNION ALL
SELECT 'holidays_events' AS table_name, 'transferred' AS column_name, 'string' AS data_type, count(*) - count(transferred) AS null_count, count(transferred) AS non_null_count FROM holidays_events
UNION ALL
SELECT 'forecast_requests' AS table_name, 'id' AS column_name, 'bigint' AS data_type, count(*) - count(id) AS null_count, count(id) AS non_null_count FROM forecast_requests
UNION ALL
SELECT 'forecast_requests' AS table_name, 'date' AS column_name, 'date' AS data_type, count(*) - count(date) AS null_count, count(date) AS non_null_count FROM forecast_requests
UNION ALL
SELECT 'forecast_requests' AS table_name, 'store_nbr' AS column_name, 'bigint' AS data_type, count(*) - count(store_nbr) AS null_count, count(store_nbr) AS non_null_count FROM forecast_requests
UNION ALL
SELECT 'forecast_requests' AS table_name, 'family' AS column_name, 'string' AS data_type, count(*) - count(family) AS null_count, count(family) AS non_null_count FROM forecast_requests
UNION ALL
SELECT 'forecast_requests' AS table_name, 'onpromotion' AS column_name, 'int' AS data_type, count(*) - count(onpromotion) AS null_count, count(onpromotion) AS non_null_count FROM forecast_requests
UNION ALL
SELECT 'places' AS table_name, 'place_id' AS column_name, 'bigint' AS data_type, count(*) - count(place_id) AS null_count, count(place_id) AS non_null_count FROM places
UNION ALL
SELECT 'places' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) - count(name) AS null_count, count(name) AS non_null_count FROM places
UNION ALL
SELECT 'places' AS table_name, 'country_code' AS column_name, 'string' AS data_type, count(*) - count(country_code) AS null_count, count(country_code) AS non_null_count FROM places
UNION ALL
SELECT 'places' AS table_name, 'lat' AS column_name, 'double' AS data_type, count(*) - count(lat) AS null_count, count(lat) AS non_null_count FROM places
UNION ALL
SELECT 'places' AS table_name, 'lng' AS column_name, 'double' AS data_type, count(*) - count(lng) AS null_count, count(lng) AS non_null_count FROM places
UNION ALL
SELECT 'places' AS table_name, 'population' AS column_name, 'bigint' AS data_type, count(*) - count(population) AS null_count, count(population) AS non_null_count FROM places
