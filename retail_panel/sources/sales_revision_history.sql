WITH versions AS (SELECT DISTINCT * FROM train WHERE sales IS NOT NULL)
SELECT id, date, store_nbr, family, row_number() OVER v AS version, sales, onpromotion,
    sales - lag(sales) OVER v AS sales_change, lead(id) OVER v AS replaced_by
FROM versions
WINDOW v AS (PARTITION BY date, store_nbr, family ORDER BY id)
