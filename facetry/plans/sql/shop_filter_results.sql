-- Every page of the shop's filter links: twelve published products a page, in the order of each link.
WITH p AS (SELECT p.*, c.slug AS category, k.slug AS collection FROM products p
  LEFT JOIN categories c ON c.id = p.category_id LEFT JOIN collections k ON k.id = p.collection_id WHERE p.is_published),
m AS (
  SELECT 'gold' AS request, id, row_number() OVER (ORDER BY price DESC, id) AS n FROM p
  WHERE category IN ('rings', 'necklaces') AND material IN ('Gold', 'Rose Gold')
  UNION ALL SELECT 'gifts', id, row_number() OVER (ORDER BY created_at DESC, id) FROM p
  WHERE occasion IN ('gift', 'festive') AND price BETWEEN 1000 AND 5000
  UNION ALL SELECT 'rated', id, row_number() OVER (ORDER BY rating DESC, id) FROM p
  WHERE collection IN ('moonlit', 'noir', 'temple-gold') AND rating >= 4.5
  UNION ALL SELECT 'pale', id, row_number() OVER (ORDER BY price, id) FROM p
  WHERE stone IN ('Pearl', 'Opal') AND color IN ('White', 'Rose')
  UNION ALL SELECT 'picks', id, row_number() OVER (ORDER BY created_at DESC, id) FROM p
  WHERE is_best_seller AND NOT is_trending)
SELECT request, CAST((n - 1) // 12 + 1 AS INT) AS page, CAST((n - 1) % 12 + 1 AS INT) AS position, id AS product_id,
  count(*) OVER (PARTITION BY request) AS total FROM m
