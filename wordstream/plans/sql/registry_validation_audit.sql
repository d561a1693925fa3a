WITH f AS (
  SELECT id,
         nome IS NULL OR regexp_full_match(nome, '[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*') AS blank_nome,
         email IS NULL OR regexp_full_match(email, '[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*') AS blank_email,
         resumo IS NULL OR regexp_full_match(resumo, '[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*') AS blank_resumo
  FROM registry_users)
SELECT * FROM f WHERE blank_nome OR blank_email OR blank_resumo
