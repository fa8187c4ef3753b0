-- uses: customer_balances_as_of
WITH periods AS (
    SELECT max(day) AS pe
    FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2026-10-14', INTERVAL 1 DAY)) AS DATE) AS day)
    GROUP BY year(day), month(day)
), sales AS (
    SELECT p.pe AS period_end, replace(s.company, '_', '.') AS company, s.customer_no,
           CAST(sum(s.amount) AS DECIMAL(18,2)) AS sales
    FROM sales_invoice s CROSS JOIN periods p
    WHERE CAST(s.posting_date AS DATE) BETWEEN p.pe - 89 AND p.pe
    GROUP BY 1, 2, 3
)
SELECT coalesce(b.period_end, s.period_end) AS period_end, coalesce(b.company, s.company) AS company,
       coalesce(b.customer_no, s.customer_no) AS customer_no, b.balance,
       coalesce(s.sales, CAST(0 AS DECIMAL(18,2))) AS sales,
       CAST(b.balance AS DOUBLE) / nullif(CAST(s.sales AS DOUBLE), 0) * 90.0 AS dso
FROM customer_balances_as_of b
FULL OUTER JOIN sales s ON s.period_end = b.period_end AND s.company IS NOT DISTINCT FROM b.company
 AND s.customer_no IS NOT DISTINCT FROM b.customer_no
