-- Detail page data of every published product with both recommendation lists.
WITH pub AS (SELECT * FROM products WHERE is_published),
rel AS (
  SELECT a.id AS pid, list(c.id ORDER BY c.created_at DESC, c.id) AS ids
  FROM pub a JOIN pub c ON a.category_id = c.category_id AND a.id <> c.id GROUP BY a.id),
look AS (
  SELECT a.id AS pid, list(c.id ORDER BY c.created_at DESC, c.id) AS ids
  FROM pub a JOIN pub c ON a.collection_id = c.collection_id AND a.id <> c.id AND a.category_id IS DISTINCT FROM c.category_id
  GROUP BY a.id)
SELECT p.id AS product_id, p.slug, CASE WHEN p.old_price IS NOT NULL AND p.old_price > p.price AND p.old_price <> 0 THEN CAST((200 * (CAST(p.old_price * 100 AS BIGINT) - CAST(p.price * 100 AS BIGINT)) + CAST(p.old_price * 100 AS BIGINT)) // (2 * CAST(p.old_price * 100 AS BIGINT)) AS INTEGER) ELSE 0 END AS discount, cat.slug AS category_slug, col.slug AS collection_slug,
  COALESCE((SELECT list(CASE WHEN regexp_matches(i.image_path, '^https?://', 'i') THEN i.image_path ELSE 'https://shop.example/uploads/' || i.image_path END ORDER BY i.display_order, i.created_at, i.id) FROM product_images i WHERE i.product_id = p.id), []) AS images,
  COALESCE(rel.ids[1:8], []) AS related_ids, COALESCE(look.ids[1:4], []) AS look_ids
FROM pub p LEFT JOIN categories cat ON cat.id = p.category_id LEFT JOIN collections col ON col.id = p.collection_id
LEFT JOIN rel ON rel.pid = p.id LEFT JOIN look ON look.pid = p.id
