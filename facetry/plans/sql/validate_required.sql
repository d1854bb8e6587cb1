-- First missing required field of every checkout and every address_add event ('' and NULL are missing).
WITH co AS (SELECT DISTINCT ON (seq) * FROM checkouts ORDER BY seq),
ad AS (SELECT DISTINCT ON (seq) * FROM account_events WHERE kind = 'address_add' ORDER BY seq),
f AS (
  SELECT 'checkouts' AS source, seq,
    CASE WHEN recipient_name IS NULL OR recipient_name = '' THEN 'recipient_name'
         WHEN recipient_phone IS NULL OR recipient_phone = '' THEN 'recipient_phone'
         WHEN address IS NULL OR address = '' THEN 'address'
         WHEN city IS NULL OR city = '' THEN 'city'
         WHEN state IS NULL OR state = '' THEN 'state'
         WHEN pincode IS NULL OR pincode = '' THEN 'pincode'
         WHEN items IS NULL OR len(items) = 0 THEN 'items' END AS field
  FROM co
  UNION ALL
  SELECT 'account_events', seq,
    CASE WHEN address IS NULL OR address.recipient_name IS NULL OR address.recipient_name = '' THEN 'recipient_name'
         WHEN address.recipient_phone IS NULL OR address.recipient_phone = '' THEN 'recipient_phone'
         WHEN address.address_line IS NULL OR address.address_line = '' THEN 'address'
         WHEN address.city IS NULL OR address.city = '' THEN 'city'
         WHEN address.state IS NULL OR address.state = '' THEN 'state'
         WHEN address.pincode IS NULL OR address.pincode = '' THEN 'pincode' END
  FROM ad)
SELECT source, seq, field FROM f WHERE field IS NOT NULL
