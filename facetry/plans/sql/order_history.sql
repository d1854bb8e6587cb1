-- Every order with its position among its customer's orders and its nested lines.
SELECT o.customer_id, CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.created_at DESC, o.id) AS INTEGER) AS position,
  o.id AS order_id, o.order_number, o.status, o.subtotal, o.grand_total, o.created_at,
  COALESCE((SELECT list(struct_pack(id := l.id, product_id := l.product_id, product_name := l.product_name, quantity := l.quantity,
                                    price := l.price, line_total := l.line_total) ORDER BY l.id)
            FROM order_lines l WHERE l.order_id = o.id), []) AS items
FROM shop_orders o
