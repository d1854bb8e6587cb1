-- Orders whose stored amounts disagree with their lines or with each other.
WITH l AS (SELECT order_id, count(*) AS n, sum(line_total) AS total, count(*) FILTER (line_total <> price * quantity) AS bad
  FROM order_lines GROUP BY order_id),
g AS (SELECT o.id AS order_id, o.order_number, COALESCE(l.n, 0) AS line_count,
    CAST(o.subtotal - COALESCE(l.total, 0) AS DECIMAL(20,2)) AS subtotal_gap,
    CAST(o.grand_total - (o.subtotal - o.discount + o.shipping_fee) AS DECIMAL(20,2)) AS grand_total_gap,
    COALESCE(l.bad, 0) AS bad_lines
  FROM shop_orders o LEFT JOIN l ON l.order_id = o.id)
SELECT * FROM g WHERE subtotal_gap <> 0 OR grand_total_gap <> 0 OR bad_lines > 0
