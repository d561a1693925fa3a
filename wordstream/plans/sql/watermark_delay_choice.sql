WITH records AS (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") AS us FROM topic_records),
ahead AS (
    SELECT topic, us, max(us) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
    FROM records),
delays AS (SELECT topic, greatest(coalesce(top - us, 0), 0) AS delay, count(*) AS n FROM ahead GROUP BY ALL),
losses AS (
    SELECT topic, delay, sum(n) OVER (PARTITION BY topic) AS records,
           coalesce(sum(n) OVER (PARTITION BY topic ORDER BY delay DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lost
    FROM delays)
SELECT topic, allowed AS allowed_per_mille, records::BIGINT AS records, min(delay) / 1000000.0 AS delay_seconds,
       arg_min(lost, delay)::BIGINT AS lost
FROM losses, (SELECT unnest([0, 1, 10, 50]) AS allowed)
WHERE 1000 * lost <= allowed * records
GROUP BY topic, allowed, records
