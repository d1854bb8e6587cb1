-- Every address of customers with a set-default event: the customer's last event clears all defaults and
-- sets its target when the target is theirs.
WITH e AS (SELECT DISTINCT ON (seq) * FROM account_events WHERE kind = 'address_set_default' ORDER BY seq),
ok AS (SELECT e.* FROM e JOIN shoppers s ON s.id = e.customer_id WHERE s.status <> 'disabled'),
last AS (SELECT customer_id, arg_max_null(address_id, seq) AS target FROM ok GROUP BY customer_id)
SELECT a.id AS address_id, a.customer_id, COALESCE(a.id = last.target, false) AS is_default
FROM addresses a JOIN last USING (customer_id)
