-- Image row count, next slot and emptiness of every product's gallery.
WITH n AS (SELECT product_id, count(*) AS c FROM product_images GROUP BY product_id)
SELECT p.id AS product_id, COALESCE(n.c, 0) AS image_count, CAST(COALESCE(n.c, 0) AS INTEGER) AS next_slot, COALESCE(n.c, 0) = 0 AS is_empty
FROM products p LEFT JOIN n ON n.product_id = p.id
