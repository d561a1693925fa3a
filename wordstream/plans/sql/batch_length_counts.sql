WITH t AS (
  SELECT make_timestamp(epoch_us(received_at) // 10000000 * 10000000) AS batch_start,
         unnest(string_split(line, ' ')) AS word
  FROM socket_lines)
SELECT batch_start, CAST(length(word) AS INTEGER) AS length, count(*) AS n
FROM t WHERE length(word) IN (6, 8, 11) GROUP BY ALL
