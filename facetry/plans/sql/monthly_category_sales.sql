-- Orders, units and revenue per month, category and order status.
SELECT CAST(date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS DATE) AS month, c.slug AS category_slug, o.status,
  count(DISTINCT o.id) AS order_count, CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.line_total) AS DECIMAL(20,2)) AS revenue
FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
LEFT JOIN products p ON p.id = l.product_id LEFT JOIN categories c ON c.id = p.category_id
GROUP BY ALL
