-- First page (12) of newest published products of every category, with the category's total.
WITH p AS (SELECT id, category_id, created_at FROM products WHERE is_published)
SELECT c.slug AS category_slug, CAST(row_number() OVER (PARTITION BY c.id ORDER BY p.created_at DESC, p.id) AS INTEGER) AS position,
  p.id AS product_id, count(*) OVER (PARTITION BY c.id) AS total
FROM categories c JOIN p ON p.category_id = c.id
QUALIFY position <= 12
