WITH c AS (SELECT DISTINCT * FROM registry_changes),
d AS (SELECT id, min(change_seq) AS first_delete FROM c WHERE op = 'delete' GROUP BY id),
a AS (
  SELECT c.id,
         count(*) FILTER (WHERE op = 'insert') AS inserts,
         count(*) FILTER (WHERE op = 'delete') AS deletes,
         count(*) FILTER (WHERE op = 'insert' AND change_seq > first_delete) AS reuses,
         min(change_seq) FILTER (WHERE op = 'insert' AND change_seq > first_delete) AS first_reuse_seq
  FROM c LEFT JOIN d USING (id) GROUP BY c.id)
SELECT * FROM a WHERE reuses > 0
