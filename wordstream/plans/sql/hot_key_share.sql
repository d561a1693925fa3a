WITH r AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records),
k AS (SELECT decode(key) AS key_text, count(*) AS records FROM r GROUP BY 1),
t AS (SELECT sum(records) AS total FROM k)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key_text ASC NULLS LAST) AS INTEGER) AS rank,
       key_text, records, records / total AS share
FROM k, t
ORDER BY records DESC, key_text ASC NULLS LAST
LIMIT 20
