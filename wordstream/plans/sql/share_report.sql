WITH s AS (SELECT DISTINCT * FROM report_slices),
t AS (SELECT *, sum(amount) OVER (PARTITION BY report_id) AS total FROM s)
SELECT report_id, slice_no, title, strftime(requested_on, '%d/%m/%Y') AS date_label, label, amount,
       CASE WHEN total <> 0 THEN 100.0 * amount / total END AS share,
       CASE WHEN total <> 0 AND amount IS NOT NULL
            THEN printf('%.1f%%', round_even(1000::DOUBLE * amount / total, 0) / 10) END AS share_label
FROM t
