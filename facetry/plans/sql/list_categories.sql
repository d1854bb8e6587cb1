-- Visible categories in display order with resolved image URLs.
SELECT CAST(row_number() OVER (ORDER BY display_order, name COLLATE "binary", id) AS INTEGER) AS position, id, slug, name,
  CASE WHEN image IS NULL THEN NULL WHEN image = '' THEN '' WHEN regexp_matches(image, '^https?://', 'i') THEN image
       ELSE 'https://shop.example/uploads/' || image END AS image_url, display_order
FROM categories WHERE NOT hidden
