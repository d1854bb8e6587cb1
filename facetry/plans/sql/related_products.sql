-- Naive self-join: newest 8 other published products of the same category per published anchor.
WITH p AS (SELECT id, category_id, created_at FROM products WHERE is_published)
SELECT a.id AS product_id, CAST(row_number() OVER (PARTITION BY a.id ORDER BY c.created_at DESC, c.id) AS INTEGER) AS rank, c.id AS related_id
FROM p a JOIN p c ON a.category_id = c.category_id AND a.id <> c.id
QUALIFY rank <= 8
