-- Distinct families and stores of the sales lines, states and cities of the store list.
SELECT DISTINCT member_kind, member FROM (
    SELECT 'family' AS member_kind, family AS member FROM train
    UNION ALL SELECT 'store', CAST(store_nbr AS VARCHAR) FROM train
    UNION ALL SELECT 'state', state FROM stores
    UNION ALL SELECT 'city', city FROM stores)
WHERE member IS NOT NULL
