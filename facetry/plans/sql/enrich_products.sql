-- Category and collection id, slug and name of every product.
SELECT p.id, c.id AS category_id, c.slug AS category_slug, c.name AS category_name,
  l.id AS collection_id, l.slug AS collection_slug, l.name AS collection_name
FROM products p LEFT JOIN categories c ON c.id = p.category_id LEFT JOIN collections l ON l.id = p.collection_id
