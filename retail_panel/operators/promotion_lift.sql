-- Mean log sales on promotion days against other days, per store and family.
WITH d AS (
    SELECT store_nbr, family, date, CAST(sum(sales) AS DOUBLE) AS s, coalesce(sum(onpromotion) > 0, false) AS promo
    FROM train GROUP BY store_nbr, family, date
),
a AS (
    SELECT store_nbr, family, count_if(promo) AS promo_days, count_if(NOT promo) AS base_days,
           avg(CASE WHEN promo THEN ln(1 + greatest(s, 0)) END) AS promo_mean_log,
           avg(CASE WHEN NOT promo THEN ln(1 + greatest(s, 0)) END) AS base_mean_log
    FROM d WHERE s IS NOT NULL GROUP BY store_nbr, family
)
SELECT *, exp(promo_mean_log - base_mean_log) - 1 AS lift FROM a
