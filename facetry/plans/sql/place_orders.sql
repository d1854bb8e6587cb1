-- One row per distinct checkout seq: first failing rule, or the next order number after the highest existing one.
WITH c AS (SELECT DISTINCT ON (seq) * FROM checkouts ORDER BY seq),
g AS (
  SELECT c.*, CASE
      WHEN c.customer_id IS NULL OR s.id IS NULL THEN 'unknown_customer'
      WHEN s.status = 'disabled' THEN 'disabled'
      WHEN c.recipient_name IS NULL OR c.recipient_name = '' OR c.recipient_phone IS NULL OR c.recipient_phone = ''
        OR c.address IS NULL OR c.address = '' OR c.city IS NULL OR c.city = '' OR c.state IS NULL OR c.state = ''
        OR c.pincode IS NULL OR c.pincode = '' THEN 'missing_delivery_details'
      WHEN c.items IS NULL OR len(c.items) = 0 THEN 'no_items'
      WHEN len(list_filter(c.items, lambda i: i.product_id IS NULL OR i.name IS NULL OR i.quantity IS NULL
                                        OR i.price IS NULL OR i.line_total IS NULL)) > 0 THEN 'bad_item'
      ELSE 'accepted' END AS outcome
  FROM c LEFT JOIN shoppers s ON s.id = c.customer_id),
h AS (SELECT COALESCE(max(TRY_CAST(regexp_extract(order_number, '^OR([0-9]+)$', 1) AS BIGINT)), 0) AS h FROM shop_orders),
n AS (SELECT seq, row_number() OVER (ORDER BY seq) AS k FROM g WHERE outcome = 'accepted')
SELECT g.seq, g.outcome,
  CASE WHEN n.k IS NOT NULL THEN 'OR' || lpad(CAST(h.h + n.k AS VARCHAR), CAST(greatest(4, length(CAST(h.h + n.k AS VARCHAR))) AS INTEGER), '0') END AS order_number,
  g.customer_id, CASE WHEN g.outcome = 'accepted' THEN CAST(len(g.items) AS INTEGER) END AS line_count,
  CASE WHEN g.outcome = 'accepted' THEN COALESCE(g.grand_total, 0) END AS grand_total
FROM g LEFT JOIN n USING (seq), h
