-- uses: ar_aging_by_posting, ar_aging_legacy
WITH n AS (SELECT period_end, replace(company, '_', '.') AS company, customer_no, sum(balance) AS amount_new
           FROM ar_aging_by_posting GROUP BY 1, 2, 3),
o AS (SELECT period_end, replace(company, '_', '.') AS company, customer_no, sum(balance) AS amount_old
      FROM ar_aging_legacy GROUP BY 1, 2, 3),
j AS (
    SELECT n.period_end AS period_new, n.company AS company_new, n.customer_no AS customer_no_new,
           o.period_end AS period_old, o.company AS company_old, o.customer_no AS customer_no_old,
           CAST(n.amount_new AS DECIMAL(18,2)) AS amount_new, CAST(o.amount_old AS DECIMAL(18,2)) AS amount_old,
           CAST(round(coalesce(n.amount_new, 0) - coalesce(o.amount_old, 0), 0) AS DECIMAL(18,0)) AS variance
    FROM n FULL OUTER JOIN o ON n.period_end IS NOT DISTINCT FROM o.period_end
     AND n.company IS NOT DISTINCT FROM o.company AND n.customer_no IS NOT DISTINCT FROM o.customer_no
)
SELECT * FROM j WHERE variance > 1 AND coalesce(period_new, period_old) <= DATE '2026-04-30'
