WITH n AS (
  SELECT id, lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS email_norm
  FROM registry_users
  WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*'))
SELECT email_norm, count(*) AS n_ids, list(id ORDER BY id) AS ids
FROM n GROUP BY email_norm HAVING count(*) >= 2
