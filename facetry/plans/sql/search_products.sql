-- Storefront search page: published, in stock, discount >= 10, term 'ring', by discount then id, page 1 of 12.
WITH m AS (
  SELECT p.id, p.name, p.price, CASE WHEN p.old_price IS NOT NULL AND p.old_price > p.price AND p.old_price <> 0 THEN CAST((200 * (CAST(p.old_price * 100 AS BIGINT) - CAST(p.price * 100 AS BIGINT)) + CAST(p.old_price * 100 AS BIGINT)) // (2 * CAST(p.old_price * 100 AS BIGINT)) AS INTEGER) ELSE 0 END AS discount, c.name AS category_name
  FROM products p LEFT JOIN categories c ON c.id = p.category_id
  WHERE p.is_published AND p.stock_qty > 0
    AND (p.name ILIKE '%ring%' ESCAPE '\' OR p.sku ILIKE '%ring%' ESCAPE '\' OR p.material ILIKE '%ring%' ESCAPE '\'
         OR p.stone ILIKE '%ring%' ESCAPE '\' OR c.name ILIKE '%ring%' ESCAPE '\')
), f AS (SELECT * FROM m WHERE discount >= 10),
t AS (SELECT count(*) AS total FROM f),
page AS (SELECT *, row_number() OVER (ORDER BY discount DESC, id) AS position FROM f QUALIFY position <= 12)
SELECT CAST(position AS INTEGER) AS position, id, name, price, discount, category_name, total,
  COALESCE((SELECT list(CASE WHEN regexp_matches(i.image_path, '^https?://', 'i') THEN i.image_path ELSE 'https://shop.example/uploads/' || i.image_path END ORDER BY i.display_order, i.created_at, i.id) FROM product_images i WHERE i.product_id = page.id), []) AS images
FROM page, t
