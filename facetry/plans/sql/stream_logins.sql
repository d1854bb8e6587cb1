-- Login state per exact email: first and latest login by seq, latest profile fields, distinct login count.
WITH l AS (SELECT DISTINCT ON (seq) * FROM account_events WHERE kind = 'login' AND email IS NOT NULL ORDER BY seq)
SELECT email, min(seq) AS first_seq, arg_min(event_ts, seq) AS first_login, max(seq) AS last_seq,
  arg_max(event_ts, seq) AS last_login, arg_max_null(google_id, seq) AS google_id,
  arg_max_null(full_name, seq) AS full_name, arg_max_null(profile_image, seq) AS profile_image, count(*) AS login_count
FROM l GROUP BY email
