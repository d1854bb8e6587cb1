-- Every shopper with a newest-first summary of each order.
SELECT c.id, c.email, c.full_name, c.phone, c.status,
  COALESCE((SELECT list(struct_pack(id := o.id, order_number := o.order_number, status := o.status, grand_total := o.grand_total,
                                    created_at := o.created_at) ORDER BY o.created_at DESC, o.id)
            FROM shop_orders o WHERE o.customer_id = c.id), []) AS orders
FROM shoppers c
