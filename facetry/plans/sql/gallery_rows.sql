-- Every image row with its gallery position and URL.
SELECT i.id, i.product_id, CAST(row_number() OVER (PARTITION BY i.product_id ORDER BY i.display_order, i.created_at, i.id) AS INTEGER) AS position,
  i.image_path, CASE WHEN regexp_matches(i.image_path, '^https?://', 'i') THEN i.image_path ELSE 'https://shop.example/uploads/' || i.image_path END AS url, i.is_thumbnail, i.display_order
FROM product_images i
