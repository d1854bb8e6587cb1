-- Accepted profile edits per shopper: last non-blank trimmed name (else kept), last trimmed phone (blank clears).
WITH e AS (SELECT DISTINCT ON (seq) * FROM account_events WHERE kind = 'profile_edit' ORDER BY seq),
ok AS (
  SELECT e.seq, e.event_ts, e.customer_id,
    regexp_replace(e.full_name, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS name_t,
    NULLIF(regexp_replace(e.phone, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS phone_t
  FROM e JOIN shoppers s ON s.id = e.customer_id WHERE s.status <> 'disabled'),
f AS (
  SELECT customer_id, arg_max(name_t, seq) FILTER (WHERE name_t IS NOT NULL AND name_t <> '') AS name_t,
    arg_max_null(phone_t, seq) AS phone_t, arg_max(event_ts, seq) AS ts
  FROM ok GROUP BY customer_id)
SELECT s.id, COALESCE(f.name_t, s.full_name) AS full_name, f.phone_t AS phone, f.ts AS updated_at
FROM f JOIN shoppers s ON s.id = f.customer_id
