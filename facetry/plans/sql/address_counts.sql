-- Saved-address and default counts of every shopper.
SELECT c.id AS customer_id, count(a.id) AS address_count, count(a.id) FILTER (WHERE a.is_default) AS default_count
FROM shoppers c LEFT JOIN addresses a ON a.customer_id = c.id GROUP BY c.id
