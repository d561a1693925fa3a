WITH t AS (
  SELECT make_timestamp(epoch_us(received_at) // 10000000 * 10000000) AS batch_start,
         unnest(string_split(line, ' ')) AS word
  FROM socket_lines)
SELECT batch_start, chr(code) AS initial, n
FROM (SELECT batch_start, unicode(word) AS code, count(*) AS n
      FROM t WHERE regexp_matches(word, '^[SPR]') GROUP BY ALL)
