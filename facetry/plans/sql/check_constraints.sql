-- Unique, foreign-key, not-null and length violations of the eight snapshot tables.
SELECT 'categories' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:id' AS rule FROM categories
  WHERE id IN (SELECT id FROM categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'categories' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:slug' AS rule FROM categories
  WHERE slug IN (SELECT slug FROM categories WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1)
UNION ALL
SELECT 'collections' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:id' AS rule FROM collections
  WHERE id IN (SELECT id FROM collections WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'collections' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:slug' AS rule FROM collections
  WHERE slug IN (SELECT slug FROM collections WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1)
UNION ALL
SELECT 'products' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:id' AS rule FROM products
  WHERE id IN (SELECT id FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'products' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:slug' AS rule FROM products
  WHERE slug IN (SELECT slug FROM products WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1)
UNION ALL
SELECT 'product_images' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:id' AS rule FROM product_images
  WHERE id IN (SELECT id FROM product_images WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'shoppers' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:id' AS rule FROM shoppers
  WHERE id IN (SELECT id FROM shoppers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'shoppers' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:email' AS rule FROM shoppers
  WHERE email IN (SELECT email FROM shoppers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'shoppers' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:google_id' AS rule FROM shoppers
  WHERE google_id IN (SELECT google_id FROM shoppers WHERE google_id IS NOT NULL GROUP BY google_id HAVING count(*) > 1)
UNION ALL
SELECT 'addresses' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:id' AS rule FROM addresses
  WHERE id IN (SELECT id FROM addresses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:id' AS rule FROM shop_orders
  WHERE id IN (SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:order_number' AS rule FROM shop_orders
  WHERE order_number IN (SELECT order_number FROM shop_orders WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1)
UNION ALL
SELECT 'order_lines' AS table_name, CAST(id AS VARCHAR) AS row_key, 'unique:id' AS rule FROM order_lines
  WHERE id IN (SELECT id FROM order_lines WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'product_images', CAST(id AS VARCHAR), 'fk:product_id' FROM product_images
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = product_images.product_id)
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'fk:category_id' FROM products
  WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.id = products.category_id)
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'fk:collection_id' FROM products
  WHERE collection_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM collections p WHERE p.id = products.collection_id)
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'fk:customer_id' FROM addresses
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers p WHERE p.id = addresses.customer_id)
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'fk:customer_id' FROM shop_orders
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers p WHERE p.id = shop_orders.customer_id)
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'fk:order_id' FROM order_lines
  WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = order_lines.order_id)
UNION ALL
SELECT 'categories', CAST(id AS VARCHAR), 'not_null:id' FROM categories WHERE id IS NULL
UNION ALL
SELECT 'categories', CAST(id AS VARCHAR), 'not_null:slug' FROM categories WHERE slug IS NULL
UNION ALL
SELECT 'categories', CAST(id AS VARCHAR), 'not_null:name' FROM categories WHERE name IS NULL
UNION ALL
SELECT 'categories', CAST(id AS VARCHAR), 'not_null:hidden' FROM categories WHERE hidden IS NULL
UNION ALL
SELECT 'categories', CAST(id AS VARCHAR), 'not_null:display_order' FROM categories WHERE display_order IS NULL
UNION ALL
SELECT 'categories', CAST(id AS VARCHAR), 'not_null:created_at' FROM categories WHERE created_at IS NULL
UNION ALL
SELECT 'categories', CAST(id AS VARCHAR), 'not_null:updated_at' FROM categories WHERE updated_at IS NULL
UNION ALL
SELECT 'collections', CAST(id AS VARCHAR), 'not_null:id' FROM collections WHERE id IS NULL
UNION ALL
SELECT 'collections', CAST(id AS VARCHAR), 'not_null:slug' FROM collections WHERE slug IS NULL
UNION ALL
SELECT 'collections', CAST(id AS VARCHAR), 'not_null:name' FROM collections WHERE name IS NULL
UNION ALL
SELECT 'collections', CAST(id AS VARCHAR), 'not_null:hidden' FROM collections WHERE hidden IS NULL
UNION ALL
SELECT 'collections', CAST(id AS VARCHAR), 'not_null:display_order' FROM collections WHERE display_order IS NULL
UNION ALL
SELECT 'collections', CAST(id AS VARCHAR), 'not_null:created_at' FROM collections WHERE created_at IS NULL
UNION ALL
SELECT 'collections', CAST(id AS VARCHAR), 'not_null:updated_at' FROM collections WHERE updated_at IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:id' FROM products WHERE id IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:slug' FROM products WHERE slug IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:name' FROM products WHERE name IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:price' FROM products WHERE price IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:cost_price' FROM products WHERE cost_price IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:stock_qty' FROM products WHERE stock_qty IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:rating' FROM products WHERE rating IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:review_count' FROM products WHERE review_count IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:tags' FROM products WHERE tags IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:specs' FROM products WHERE specs IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:delivery_days' FROM products WHERE delivery_days IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:return_days' FROM products WHERE return_days IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:cod_available' FROM products WHERE cod_available IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:variants' FROM products WHERE variants IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:is_best_seller' FROM products WHERE is_best_seller IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:is_new_arrival' FROM products WHERE is_new_arrival IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:is_featured' FROM products WHERE is_featured IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:is_trending' FROM products WHERE is_trending IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:is_coming_soon' FROM products WHERE is_coming_soon IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:is_published' FROM products WHERE is_published IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:created_at' FROM products WHERE created_at IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'not_null:updated_at' FROM products WHERE updated_at IS NULL
UNION ALL
SELECT 'product_images', CAST(id AS VARCHAR), 'not_null:id' FROM product_images WHERE id IS NULL
UNION ALL
SELECT 'product_images', CAST(id AS VARCHAR), 'not_null:product_id' FROM product_images WHERE product_id IS NULL
UNION ALL
SELECT 'product_images', CAST(id AS VARCHAR), 'not_null:image_path' FROM product_images WHERE image_path IS NULL
UNION ALL
SELECT 'product_images', CAST(id AS VARCHAR), 'not_null:is_thumbnail' FROM product_images WHERE is_thumbnail IS NULL
UNION ALL
SELECT 'product_images', CAST(id AS VARCHAR), 'not_null:display_order' FROM product_images WHERE display_order IS NULL
UNION ALL
SELECT 'product_images', CAST(id AS VARCHAR), 'not_null:created_at' FROM product_images WHERE created_at IS NULL
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'not_null:id' FROM shoppers WHERE id IS NULL
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'not_null:google_id' FROM shoppers WHERE google_id IS NULL
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'not_null:email' FROM shoppers WHERE email IS NULL
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'not_null:full_name' FROM shoppers WHERE full_name IS NULL
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'not_null:status' FROM shoppers WHERE status IS NULL
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'not_null:created_at' FROM shoppers WHERE created_at IS NULL
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'not_null:updated_at' FROM shoppers WHERE updated_at IS NULL
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'not_null:last_login' FROM shoppers WHERE last_login IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:id' FROM addresses WHERE id IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:customer_id' FROM addresses WHERE customer_id IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:label' FROM addresses WHERE label IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:recipient_name' FROM addresses WHERE recipient_name IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:recipient_phone' FROM addresses WHERE recipient_phone IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:address_line' FROM addresses WHERE address_line IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:city' FROM addresses WHERE city IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:state' FROM addresses WHERE state IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:pincode' FROM addresses WHERE pincode IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:is_default' FROM addresses WHERE is_default IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:created_at' FROM addresses WHERE created_at IS NULL
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'not_null:updated_at' FROM addresses WHERE updated_at IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:id' FROM shop_orders WHERE id IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:order_number' FROM shop_orders WHERE order_number IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:customer_id' FROM shop_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:recipient_name' FROM shop_orders WHERE recipient_name IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:recipient_phone' FROM shop_orders WHERE recipient_phone IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:address_line' FROM shop_orders WHERE address_line IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:city' FROM shop_orders WHERE city IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:state' FROM shop_orders WHERE state IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:pincode' FROM shop_orders WHERE pincode IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:subtotal' FROM shop_orders WHERE subtotal IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:discount' FROM shop_orders WHERE discount IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:shipping_fee' FROM shop_orders WHERE shipping_fee IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:grand_total' FROM shop_orders WHERE grand_total IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:status' FROM shop_orders WHERE status IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:created_at' FROM shop_orders WHERE created_at IS NULL
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'not_null:updated_at' FROM shop_orders WHERE updated_at IS NULL
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'not_null:id' FROM order_lines WHERE id IS NULL
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'not_null:order_id' FROM order_lines WHERE order_id IS NULL
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'not_null:product_id' FROM order_lines WHERE product_id IS NULL
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'not_null:product_name' FROM order_lines WHERE product_name IS NULL
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'not_null:quantity' FROM order_lines WHERE quantity IS NULL
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'not_null:price' FROM order_lines WHERE price IS NULL
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'not_null:line_total' FROM order_lines WHERE line_total IS NULL
UNION ALL
SELECT 'categories', CAST(id AS VARCHAR), 'length:slug' FROM categories WHERE length(slug) > 150
UNION ALL
SELECT 'categories', CAST(id AS VARCHAR), 'length:name' FROM categories WHERE length(name) > 150
UNION ALL
SELECT 'collections', CAST(id AS VARCHAR), 'length:slug' FROM collections WHERE length(slug) > 150
UNION ALL
SELECT 'collections', CAST(id AS VARCHAR), 'length:name' FROM collections WHERE length(name) > 150
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'length:id' FROM products WHERE length(id) > 50
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'length:slug' FROM products WHERE length(slug) > 200
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'length:name' FROM products WHERE length(name) > 255
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'length:sku' FROM products WHERE length(sku) > 100
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'length:brand' FROM products WHERE length(brand) > 150
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'length:occasion' FROM products WHERE length(occasion) > 50
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'length:material' FROM products WHERE length(material) > 100
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'length:stone' FROM products WHERE length(stone) > 100
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'length:color' FROM products WHERE length(color) > 100
UNION ALL
SELECT 'product_images', CAST(id AS VARCHAR), 'length:product_id' FROM product_images WHERE length(product_id) > 50
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'length:google_id' FROM shoppers WHERE length(google_id) > 255
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'length:email' FROM shoppers WHERE length(email) > 255
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'length:full_name' FROM shoppers WHERE length(full_name) > 255
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'length:phone' FROM shoppers WHERE length(phone) > 20
UNION ALL
SELECT 'shoppers', CAST(id AS VARCHAR), 'length:status' FROM shoppers WHERE length(status) > 20
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'length:label' FROM addresses WHERE length(label) > 50
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'length:recipient_name' FROM addresses WHERE length(recipient_name) > 255
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'length:recipient_phone' FROM addresses WHERE length(recipient_phone) > 20
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'length:city' FROM addresses WHERE length(city) > 100
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'length:state' FROM addresses WHERE length(state) > 100
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'length:pincode' FROM addresses WHERE length(pincode) > 10
UNION ALL
SELECT 'addresses', CAST(id AS VARCHAR), 'length:landmark' FROM addresses WHERE length(landmark) > 255
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'length:order_number' FROM shop_orders WHERE length(order_number) > 20
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'length:recipient_name' FROM shop_orders WHERE length(recipient_name) > 255
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'length:recipient_phone' FROM shop_orders WHERE length(recipient_phone) > 20
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'length:city' FROM shop_orders WHERE length(city) > 100
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'length:state' FROM shop_orders WHERE length(state) > 100
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'length:pincode' FROM shop_orders WHERE length(pincode) > 10
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'length:landmark' FROM shop_orders WHERE length(landmark) > 255
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'length:coupon' FROM shop_orders WHERE length(coupon) > 50
UNION ALL
SELECT 'shop_orders', CAST(id AS VARCHAR), 'length:status' FROM shop_orders WHERE length(status) > 20
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'length:product_id' FROM order_lines WHERE length(product_id) > 50
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'length:product_name' FROM order_lines WHERE length(product_name) > 255
UNION ALL
SELECT 'order_lines', CAST(id AS VARCHAR), 'length:variant_label' FROM order_lines WHERE length(variant_label) > 100
