-- Box statistics of store-day measures by weekday, month and store.
WITH daily AS (
    SELECT t.store_nbr, t.date, t.sales_sum, t.onpromotion_sum, CAST(x.n AS BIGINT) AS transactions_sum
    FROM (SELECT store_nbr, date, CAST(sum(sales) AS DOUBLE) AS sales_sum,
                 CAST(sum(onpromotion) AS BIGINT) AS onpromotion_sum
          FROM train GROUP BY store_nbr, date) t
    LEFT JOIN (SELECT date, store_nbr, max(transactions) AS n FROM store_transactions GROUP BY date, store_nbr) x
      ON t.store_nbr = x.store_nbr AND t.date = x.date
),
lv AS (
    SELECT g.grouping, g.grp, m.measure, m.value FROM daily,
    LATERAL (SELECT unnest([{'grouping': 'weekday', 'grp': dayname(date)}, {'grouping': 'month', 'grp': CAST(month(date) AS VARCHAR)},
                            {'grouping': 'store', 'grp': CAST(store_nbr AS VARCHAR)}], recursive := true)) g,
    LATERAL (SELECT unnest([{'measure': 'sales_sum', 'value': CAST(sales_sum AS DOUBLE)}, {'measure': 'onpromotion_sum', 'value': CAST(onpromotion_sum AS DOUBLE)},
                            {'measure': 'transactions_sum', 'value': CAST(transactions_sum AS DOUBLE)}], recursive := true)) m
    WHERE m.value IS NOT NULL
),
q AS (
    SELECT grouping, grp, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3 FROM lv GROUP BY ALL
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.grouping, f.grp, f.measure, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(CASE WHEN v.value BETWEEN f.lower_fence AND f.upper_fence THEN v.value END) AS whisker_low,
       max(CASE WHEN v.value BETWEEN f.lower_fence AND f.upper_fence THEN v.value END) AS whisker_high,
       count_if(NOT (v.value BETWEEN f.lower_fence AND f.upper_fence)) AS outliers
FROM f JOIN lv v ON f.grouping = v.grouping AND f.grp = v.grp AND f.measure = v.measure
GROUP BY ALL
