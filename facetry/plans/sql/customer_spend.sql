-- Every shopper with order count and lifetime spend, latest login first.
WITH s AS (SELECT customer_id, count(*) AS n, sum(grand_total) AS total FROM shop_orders GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY c.last_login DESC, c.id) AS position, c.id, c.email, c.full_name, c.status,
  COALESCE(s.n, 0) AS order_count, CAST(COALESCE(s.total, 0) AS DECIMAL(20,2)) AS total_spent
FROM shoppers c LEFT JOIN s ON s.customer_id = c.id
