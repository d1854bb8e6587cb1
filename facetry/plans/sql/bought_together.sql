-- The eight published products that most orders name beside each published product.
WITH b AS (SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN products p ON p.id = l.product_id WHERE p.is_published),
n AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS order_count
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY order_count DESC, companion_id) AS INT) AS rank,
  companion_id, order_count FROM n QUALIFY rank <= 8
