-- Every slug and id string resolved as a storefront key: published slug match first, then published id.
WITH k AS (SELECT slug AS key FROM products WHERE slug IS NOT NULL UNION SELECT id FROM products WHERE id IS NOT NULL)
SELECT k.key, COALESCE((SELECT min(id) FROM products p WHERE p.is_published AND p.slug = k.key),
                       (SELECT min(id) FROM products p WHERE p.is_published AND p.id = k.key)) AS product_id
FROM k
