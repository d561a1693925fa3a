WITH c AS (SELECT DISTINCT * FROM registry_changes),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_seq DESC, (op = 'delete') DESC) AS rn FROM c)
SELECT id, nome, email, resumo, change_seq FROM l WHERE rn = 1 AND op = 'insert'
