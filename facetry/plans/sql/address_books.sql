-- Each customer's addresses: defaults first, then oldest first.
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY is_default DESC, created_at, id) AS INTEGER) AS position,
  id AS address_id, label, is_default
FROM addresses
