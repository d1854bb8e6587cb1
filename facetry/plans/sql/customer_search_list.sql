-- Customers found by each search term, with order count and lifetime spend, latest login first.
WITH t(term) AS (VALUES ('rao'), ('JOSÉ'), ('@example.org'), ('+91 98'), ('d_s')),
s AS (SELECT customer_id, count(*) AS n, sum(grand_total) AS total FROM shop_orders GROUP BY customer_id)
SELECT t.term, row_number() OVER (PARTITION BY t.term ORDER BY c.last_login DESC, c.id) AS position, c.id, c.full_name,
  COALESCE(s.n, 0) AS order_count, CAST(COALESCE(s.total, 0) AS DECIMAL(20,2)) AS total_spent
FROM t JOIN shoppers c ON c.full_name ILIKE '%' || t.term || '%' OR c.email ILIKE '%' || t.term || '%' OR c.phone ILIKE '%' || t.term || '%'
LEFT JOIN s ON s.customer_id = c.id
