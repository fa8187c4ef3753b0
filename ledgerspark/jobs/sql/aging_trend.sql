-- uses: ar_aging_snapshot
WITH o AS (
    SELECT period_end, replace(company, '_', '.') AS company, customer_no,
           CAST(coalesce(sum(balance) FILTER (WHERE due_aged_days < 0), 0) AS DECIMAL(18,2)) AS overdue,
           CAST(sum(balance) AS DECIMAL(18,2)) AS balance
    FROM ar_aging_snapshot GROUP BY 1, 2, 3
), months AS (
    SELECT period_end, lead(period_end) OVER (ORDER BY period_end) AS following FROM (SELECT DISTINCT period_end FROM o)
), before AS (
    SELECT m.following, o.company, o.customer_no, o.overdue FROM o JOIN months m USING (period_end) WHERE m.following IS NOT NULL
)
SELECT coalesce(o.period_end, b.following) AS period_end, coalesce(o.company, b.company) AS company,
       coalesce(o.customer_no, b.customer_no) AS customer_no, coalesce(o.balance, 0) AS balance,
       coalesce(o.overdue, 0) AS overdue, coalesce(b.overdue, 0) AS previous_overdue,
       CAST(coalesce(o.overdue, 0) - coalesce(b.overdue, 0) AS DECIMAL(18,2)) AS change
FROM o FULL OUTER JOIN before b ON b.following = o.period_end AND b.company IS NOT DISTINCT FROM o.company
 AND b.customer_no IS NOT DISTINCT FROM o.customer_no
