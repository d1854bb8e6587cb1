-- Storefront document fields of every product.
SELECT p.id, p.slug, p.name,
  CASE WHEN cat.id IS NOT NULL THEN struct_pack(id := cat.id, slug := cat.slug, name := cat.name) END AS category,
  CASE WHEN col.id IS NOT NULL THEN struct_pack(id := col.id, slug := col.slug, name := col.name) END AS collection,
  p.price, p.old_price, p.stock_qty > 0 AS in_stock, p.stock_qty BETWEEN 1 AND 5 AS low_stock, CASE WHEN p.old_price IS NOT NULL AND p.old_price > p.price AND p.old_price <> 0 THEN CAST((200 * (CAST(p.old_price * 100 AS BIGINT) - CAST(p.price * 100 AS BIGINT)) + CAST(p.old_price * 100 AS BIGINT)) // (2 * CAST(p.old_price * 100 AS BIGINT)) AS INTEGER) ELSE 0 END AS discount,
  COALESCE(p.tags, []) AS tags, COALESCE(p.specs, '{}') AS specs, COALESCE(p.variants, '[]') AS variants, p.ring_sizes,
  COALESCE((SELECT list(CASE WHEN regexp_matches(i.image_path, '^https?://', 'i') THEN i.image_path ELSE 'https://shop.example/uploads/' || i.image_path END ORDER BY i.display_order, i.created_at, i.id) FROM product_images i WHERE i.product_id = p.id), []) AS images
FROM products p LEFT JOIN categories cat ON cat.id = p.category_id LEFT JOIN collections col ON col.id = p.collection_id
