-- Addresses removed by their owners' delete events (the first such event per address), gated customers excluded.
WITH e AS (SELECT DISTINCT ON (seq) * FROM account_events WHERE kind = 'address_delete' ORDER BY seq),
ok AS (SELECT e.* FROM e JOIN shoppers s ON s.id = e.customer_id WHERE s.status <> 'disabled')
SELECT a.id AS address_id, a.customer_id, min(ok.seq) AS seq
FROM ok JOIN addresses a ON a.id = ok.address_id AND a.customer_id = ok.customer_id
GROUP BY a.id, a.customer_id
