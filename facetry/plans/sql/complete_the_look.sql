-- Naive self-join: newest 4 published products of the same collection and a null-safely different category.
WITH p AS (SELECT id, category_id, collection_id, created_at FROM products WHERE is_published)
SELECT a.id AS product_id, CAST(row_number() OVER (PARTITION BY a.id ORDER BY c.created_at DESC, c.id) AS INTEGER) AS rank, c.id AS related_id
FROM p a JOIN p c ON a.collection_id = c.collection_id AND a.id <> c.id AND a.category_id IS DISTINCT FROM c.category_id
QUALIFY rank <= 4
