-- uses: ar_aging_snapshot, ar_aging_legacy
WITH n AS (SELECT replace(company, '_', '.') AS company, period_end, document_no, count(*) AS rows_new,
                  sum(balance) AS balance_new FROM ar_aging_snapshot GROUP BY 1, 2, 3),
o AS (SELECT replace(company, '_', '.') AS company, period_end, document_no, count(*) AS rows_old,
             sum(balance) AS balance_old FROM ar_aging_legacy GROUP BY 1, 2, 3),
j AS (
    SELECT coalesce(n.company, o.company) AS company, coalesce(n.period_end, o.period_end) AS period_end,
           coalesce(n.document_no, o.document_no) AS document_no,
           n.rows_new IS NOT NULL AS new_present, o.rows_old IS NOT NULL AS old_present,
           coalesce(n.rows_new, 0) AS rows_new, coalesce(o.rows_old, 0) AS rows_old,
           CAST(coalesce(n.balance_new, 0) AS DECIMAL(18,2)) AS balance_new,
           CAST(coalesce(o.balance_old, 0) AS DECIMAL(18,2)) AS balance_old,
           CAST(coalesce(o.balance_old, 0) - coalesce(n.balance_new, 0) AS DECIMAL(18,2)) AS balance_diff,
           coalesce(o.rows_old, 0) - coalesce(n.rows_new, 0) AS rows_diff
    FROM n FULL OUTER JOIN o ON n.company IS NOT DISTINCT FROM o.company
     AND n.period_end IS NOT DISTINCT FROM o.period_end AND n.document_no IS NOT DISTINCT FROM o.document_no
)
SELECT * FROM j WHERE abs(balance_diff) > 1 OR rows_diff <> 0
