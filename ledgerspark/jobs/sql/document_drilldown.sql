-- uses: ar_aging_snapshot, ar_aging_legacy
WITH d AS (SELECT min(document_no) AS doc FROM ar_aging_snapshot
           WHERE replace(company, '_', '.') = '11.01-ALPN' AND customer_no = 'C000-000001'),
n AS (SELECT DISTINCT period_end, replace(company, '_', '.') AS company, customer_no, document_no, document_date,
             balance, posting_date, due_aged_days, invoice_aged_days
      FROM ar_aging_snapshot WHERE replace(company, '_', '.') = '11.01-ALPN' AND document_no = (SELECT doc FROM d)),
o AS (SELECT DISTINCT period_end, replace(company, '_', '.') AS company, customer_no, document_no, document_date,
             balance, posting_date, due_aged_days, invoice_aged_days
      FROM ar_aging_legacy WHERE replace(company, '_', '.') = '11.01-ALPN' AND document_no = (SELECT doc FROM d))
SELECT CASE WHEN EXISTS (SELECT 1 FROM o WHERE o IS NOT DISTINCT FROM x) AND EXISTS (SELECT 1 FROM n WHERE n IS NOT DISTINCT FROM x) THEN 'both'
            WHEN EXISTS (SELECT 1 FROM n WHERE n IS NOT DISTINCT FROM x) THEN 'new' ELSE 'old' END AS source,
       x.*
FROM (SELECT * FROM n UNION SELECT * FROM o) x
