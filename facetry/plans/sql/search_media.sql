-- Image rows whose path contains '.JPG' case-insensitively, newest first.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS position, id, product_id, image_path
FROM product_images WHERE image_path ILIKE '%.JPG%' ESCAPE '\'
