-- All sales lines of store 1.
SELECT id, date, store_nbr, family, sales, onpromotion FROM train WHERE store_nbr = 1
