WITH slices AS (SELECT DISTINCT report_id, slice_no, label, amount, CASE WHEN amount >= 0 THEN amount::HUGEINT END AS part
                FROM report_slices),
totals AS (SELECT *, NULLIF(sum(part) OVER (PARTITION BY report_id), 0)::HUGEINT AS total FROM slices),
cut AS (SELECT *, (1000 * part) // total AS tenths, (1000 * part) % total AS lost FROM totals),
placed AS (SELECT *, 1000 - sum(tenths) OVER (PARTITION BY report_id) AS missing,
                  row_number() OVER (PARTITION BY report_id ORDER BY lost DESC NULLS LAST, slice_no) AS place FROM cut),
final AS (SELECT *, (tenths + CASE WHEN place <= missing THEN 1 ELSE 0 END)::BIGINT AS t FROM placed)
SELECT report_id, slice_no, label, amount, (t // 10) || '.' || (t % 10) || '%' AS share_label FROM final
