-- Stock shared out among the lines of open orders, oldest order first; an order is ready when all its lines are filled.
WITH d AS (
  SELECT l.id AS line_id, l.order_id, l.product_id, l.quantity, greatest(l.quantity, 0) AS wanted, greatest(COALESCE(p.stock_qty, 0), 0) AS stock,
    COALESCE(sum(greatest(l.quantity, 0)) OVER (PARTITION BY l.product_id ORDER BY o.created_at, o.id, l.id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id LEFT JOIN products p ON p.id = l.product_id
  WHERE o.status IN ('Pending', 'Confirmed', 'Processing', 'Ready')),
a AS (SELECT *, CAST(least(wanted, greatest(stock - before, 0)) AS BIGINT) AS allocated FROM d)
SELECT line_id, order_id, product_id, quantity, allocated, bool_and(allocated = wanted) OVER (PARTITION BY order_id) AS order_ready FROM a
