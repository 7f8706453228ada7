WITH held AS (
    SELECT 'train.store_nbr' AS reference, CAST(store_nbr AS VARCHAR) AS value, date FROM train
    UNION ALL SELECT 'store_transactions.store_nbr', CAST(store_nbr AS VARCHAR), date FROM store_transactions
    UNION ALL SELECT 'forecast_requests.store_nbr', CAST(store_nbr AS VARCHAR), date FROM forecast_requests
    UNION ALL SELECT 'forecast_requests.family', family, date FROM forecast_requests
    UNION ALL SELECT 'holidays_events.city', locale_name, date FROM holidays_events WHERE locale = 'Local'
    UNION ALL SELECT 'holidays_events.state', locale_name, date FROM holidays_events WHERE locale = 'Regional'
),
known AS (
    SELECT DISTINCT reference, CAST(store_nbr AS VARCHAR) AS value, NULL AS plain
    FROM stores, (VALUES ('train.store_nbr'), ('store_transactions.store_nbr'), ('forecast_requests.store_nbr')) r(reference)
    UNION SELECT 'forecast_requests.family', family, lower(strip_accents(trim(family, e' \t\n\r '))) FROM train
    UNION SELECT 'holidays_events.city', city, lower(strip_accents(trim(city, e' \t\n\r '))) FROM stores WHERE city IS NOT NULL
    UNION SELECT 'holidays_events.state', state, lower(strip_accents(trim(state, e' \t\n\r '))) FROM stores WHERE state IS NOT NULL
)
SELECT reference, value, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       (SELECT CASE WHEN count(*) = 1 THEN min(k.value) END FROM known k
        WHERE k.reference = h.reference AND k.plain = lower(strip_accents(trim(h.value, e' \t\n\r ')))) AS suggestion
FROM held h
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.reference = h.reference AND k.value = h.value)
GROUP BY reference, value
