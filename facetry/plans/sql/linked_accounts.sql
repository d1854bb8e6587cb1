-- Accounts that share an email or the last ten digits of a phone, directly or through other accounts.
WITH RECURSIVE p AS (
  SELECT id AS customer_id, phone FROM shoppers UNION SELECT customer_id, recipient_phone FROM addresses
  UNION SELECT customer_id, recipient_phone FROM shop_orders),
m AS (
  SELECT DISTINCT s.id AS customer_id, right(regexp_replace(p.phone, '[^0-9]', '', 'g'), 10) AS mark
  FROM p JOIN shoppers s ON s.id = p.customer_id WHERE length(regexp_replace(p.phone, '[^0-9]', '', 'g')) >= 10
  UNION SELECT id, 'email ' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM shoppers WHERE email IS NOT NULL),
l AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM m a JOIN m b USING (mark)),
r AS (SELECT id AS a, id AS b FROM shoppers UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b),
g AS (SELECT a AS customer_id, min(b) AS group_id FROM r GROUP BY 1)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS account_count FROM g
