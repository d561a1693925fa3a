WITH once AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS payload FROM topic_records
), recent AS (
    SELECT * FROM once WHERE "timestamp" >= (SELECT date_trunc('day', max("timestamp")) FROM topic_records)
)
SELECT topic, "partition", "offset", "timestamp", payload,
       min("offset") OVER (PARTITION BY topic, "partition") AS start_offset
FROM recent
