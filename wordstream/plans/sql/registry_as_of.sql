WITH c AS (SELECT DISTINCT * FROM registry_changes WHERE changed_at <= TIMESTAMPTZ '2026-05-07 00:00:00+00'),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_seq DESC, (op = 'delete') DESC) AS rn FROM c)
SELECT id, nome, email, resumo FROM registry_users WHERE id NOT IN (SELECT id FROM c)
UNION ALL
SELECT id, nome, email, resumo FROM l WHERE rn = 1 AND op = 'insert'
