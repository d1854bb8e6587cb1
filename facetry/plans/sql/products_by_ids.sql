-- Published products named in order lines.
SELECT id, slug, name, price FROM products WHERE is_published AND id IN (SELECT product_id FROM order_lines)
