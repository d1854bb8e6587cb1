-- Orphan image rows with other rows sharing their path and orphans of the same product id.
WITH o AS (SELECT * FROM product_images WHERE product_id NOT IN (SELECT id FROM products))
SELECT o.id, o.product_id, o.image_path,
  (SELECT count(*) FROM product_images i WHERE i.image_path = o.image_path) - 1 AS shared_by,
  count(*) OVER (PARTITION BY o.product_id) AS orphan_count
FROM o
