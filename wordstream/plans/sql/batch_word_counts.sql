WITH t AS (
  SELECT make_timestamp(epoch_us(received_at) // 10000000 * 10000000) AS batch_start,
         unnest(string_split(line, ' ')) AS word
  FROM socket_lines)
SELECT batch_start, word, count(*) AS n FROM t GROUP BY ALL
