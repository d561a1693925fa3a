WITH c AS (SELECT DISTINCT * FROM registry_changes),
l AS (SELECT *, lead(change_seq) OVER w AS to_seq, lead(changed_at) OVER w AS valid_to, lead(op) OVER w AS closed_by
      FROM c WINDOW w AS (PARTITION BY id ORDER BY change_seq))
SELECT id, change_seq AS from_seq, to_seq, changed_at AS valid_from, valid_to, closed_by, nome, email, resumo
FROM l WHERE op = 'insert'
