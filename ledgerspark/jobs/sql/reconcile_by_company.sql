-- uses: ar_aging_snapshot, ar_aging_legacy
WITH n AS (SELECT replace(company, '_', '.') AS company, period_end, count(*) AS rows_new, sum(balance) AS balance_new
           FROM ar_aging_snapshot GROUP BY 1, 2),
o AS (SELECT replace(company, '_', '.') AS company, period_end, count(*) AS rows_old, sum(balance) AS balance_old
      FROM ar_aging_legacy GROUP BY 1, 2)
SELECT n.company AS company_new, o.company AS company_old, n.period_end AS period_new, o.period_end AS period_old,
       n.rows_new, o.rows_old, coalesce(o.rows_old, 0) - coalesce(n.rows_new, 0) AS rows_diff,
       CAST(n.balance_new AS DECIMAL(18,2)) AS balance_new, CAST(o.balance_old AS DECIMAL(18,2)) AS balance_old,
       CAST(round(coalesce(o.balance_old, 0) - coalesce(n.balance_new, 0), 0) AS DECIMAL(18,0)) AS balance_diff
FROM n FULL OUTER JOIN o ON n.company IS NOT DISTINCT FROM o.company AND n.period_end IS NOT DISTINCT FROM o.period_end
WHERE (n.company IS NULL AND n.period_end IS NULL AND n.rows_new IS NULL OR o.rows_old IS NULL)
  AND coalesce(n.period_end, o.period_end) <= DATE '2026-04-30'
