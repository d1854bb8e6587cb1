-- Checkout rows gated by their customer.
WITH d AS (SELECT DISTINCT seq, customer_id FROM checkouts)
SELECT d.seq, d.customer_id,
  CASE WHEN s.id IS NULL THEN 'unknown_customer' WHEN s.status = 'disabled' THEN 'disabled' ELSE 'accepted' END AS outcome
FROM d LEFT JOIN shoppers s ON s.id = d.customer_id
