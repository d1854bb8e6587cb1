-- Row and top-level column counts of the twelve shop tables and feeds.
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'categories') AS INTEGER) AS column_count
UNION ALL
SELECT 'collections' AS table_name, (SELECT count(*) FROM collections) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'collections') AS INTEGER) AS column_count
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'products') AS INTEGER) AS column_count
UNION ALL
SELECT 'product_images' AS table_name, (SELECT count(*) FROM product_images) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'product_images') AS INTEGER) AS column_count
UNION ALL
SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'shoppers') AS INTEGER) AS column_count
UNION ALL
SELECT 'addresses' AS table_name, (SELECT count(*) FROM addresses) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'addresses') AS INTEGER) AS column_count
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'shop_orders') AS INTEGER) AS column_count
UNION ALL
SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'order_lines') AS INTEGER) AS column_count
UNION ALL
SELECT 'checkouts' AS table_name, (SELECT count(*) FROM checkouts) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'checkouts') AS INTEGER) AS column_count
UNION ALL
SELECT 'account_events' AS table_name, (SELECT count(*) FROM account_events) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'account_events') AS INTEGER) AS column_count
UNION ALL
SELECT 'product_changes' AS table_name, (SELECT count(*) FROM product_changes) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'product_changes') AS INTEGER) AS column_count
UNION ALL
SELECT 'catalog_imports' AS table_name, (SELECT count(*) FROM catalog_imports) AS row_count,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'catalog_imports') AS INTEGER) AS column_count
