-- Price bounds and sorted distinct attribute values of published products.
SELECT COALESCE(min(price), 0)::DECIMAL(10,2) AS min_price, COALESCE(max(price), 0)::DECIMAL(10,2) AS max_price,
  COALESCE(list_sort(list(DISTINCT material) FILTER (WHERE material IS NOT NULL)), []) AS materials,
  COALESCE(list_sort(list(DISTINCT stone) FILTER (WHERE stone IS NOT NULL)), []) AS stones,
  COALESCE(list_sort(list(DISTINCT color) FILTER (WHERE color IS NOT NULL)), []) AS colors,
  COALESCE(list_sort(list(DISTINCT occasion) FILTER (WHERE occasion IS NOT NULL)), []) AS occasions
FROM products WHERE is_published
