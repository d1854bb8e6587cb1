-- Admin search page: all products with stock 1..5, by price then id, page 3 of the default size 12.
WITH f AS (SELECT * FROM products WHERE stock_qty > 0 AND stock_qty <= 5),
t AS (SELECT count(*) AS total FROM f),
r AS (SELECT *, row_number() OVER (ORDER BY price, id) AS rn FROM f)
SELECT CAST(rn - 24 AS INTEGER) AS position, id, price, cost_price, stock_qty, is_published, total
FROM r, t WHERE rn BETWEEN 25 AND 36
