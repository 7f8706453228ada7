-- Rows read, distinct rows loaded and rows quarantined (null key) per dimension table.
SELECT 'stores' AS table_name, (SELECT count(*) FROM stores) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stores WHERE store_nbr IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM stores WHERE store_nbr IS NULL) AS rows_quarantined
UNION ALL
SELECT 'holidays_events', (SELECT count(*) FROM holidays_events),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM holidays_events
                              WHERE date IS NOT NULL AND locale IS NOT NULL AND locale_name IS NOT NULL)),
       (SELECT count(*) FROM holidays_events WHERE date IS NULL OR locale IS NULL OR locale_name IS NULL)
UNION ALL
SELECT 'oil_prices', (SELECT count(*) FROM oil_prices),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM oil_prices WHERE date IS NOT NULL)),
       (SELECT count(*) FROM oil_prices WHERE date IS NULL)
UNION ALL
SELECT 'store_transactions', (SELECT count(*) FROM store_transactions),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM store_transactions WHERE date IS NOT NULL AND store_nbr IS NOT NULL)),
       (SELECT count(*) FROM store_transactions WHERE date IS NULL OR store_nbr IS NULL)
UNION ALL
SELECT 'forecast_requests', (SELECT count(*) FROM forecast_requests),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM forecast_requests
                              WHERE id IS NOT NULL AND date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL)),
       (SELECT count(*) FROM forecast_requests WHERE id IS NULL OR date IS NULL OR store_nbr IS NULL OR family IS NULL)
