-- uses: ar_aging_snapshot, ar_aging_legacy
WITH n AS (SELECT replace(company, '_', '.') AS company, period_end, document_no, count(*) AS rows_new,
                  sum(balance) AS balance_new FROM ar_aging_snapshot GROUP BY 1, 2, 3),
o AS (SELECT replace(company, '_', '.') AS company, period_end, document_no, count(*) AS rows_old,
             sum(balance) AS balance_old FROM ar_aging_legacy GROUP BY 1, 2, 3)
SELECT n.company AS company_new, n.document_no AS document_no_new, o.company AS company_old,
       o.document_no AS document_no_old, n.period_end AS period_new, o.period_end AS period_old,
       n.rows_new, o.rows_old, CAST(n.balance_new AS DECIMAL(18,2)) AS balance_new,
       CAST(o.balance_old AS DECIMAL(18,2)) AS balance_old,
       CAST(coalesce(o.balance_old, 0) - coalesce(n.balance_new, 0) AS DECIMAL(18,2)) AS balance_diff,
       coalesce(o.rows_old, 0) - coalesce(n.rows_new, 0) AS rows_diff
FROM n FULL OUTER JOIN o ON n.company IS NOT DISTINCT FROM o.company AND n.period_end IS NOT DISTINCT FROM o.period_end
 AND n.document_no IS NOT DISTINCT FROM o.document_no
WHERE n.rows_new IS NULL OR o.rows_old IS NULL
