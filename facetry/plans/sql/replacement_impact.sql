-- For every image row whose path is shared, each distinct product whose gallery holds that path.
WITH shared AS (SELECT image_path FROM product_images GROUP BY image_path HAVING count(*) > 1)
SELECT DISTINCT r.id AS image_id, r.image_path, i.product_id
FROM product_images r JOIN shared USING (image_path) JOIN product_images i ON i.image_path = r.image_path
