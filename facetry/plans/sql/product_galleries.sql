-- Gallery URL list of every catalogue product with image rows.
SELECT i.product_id, list(CASE WHEN regexp_matches(i.image_path, '^https?://', 'i') THEN i.image_path ELSE 'https://shop.example/uploads/' || i.image_path END ORDER BY i.display_order, i.created_at, i.id) AS images, CAST(count(*) AS INTEGER) AS image_count
FROM product_images i WHERE i.product_id IN (SELECT id FROM products) GROUP BY i.product_id
