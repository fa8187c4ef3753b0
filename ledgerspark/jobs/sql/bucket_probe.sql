-- uses: ar_aging_snapshot, ar_aging_legacy
WITH d AS (SELECT min(document_no) AS doc FROM ar_aging_snapshot
           WHERE replace(company, '_', '.') = '11.01-ALPN' AND customer_no = 'C000-000001'),
r AS (
    SELECT period_end, replace(company, '_', '.') AS company, customer_no, document_no, balance, due_aged_days, invoice_aged_days
    FROM ar_aging_snapshot WHERE replace(company, '_', '.') = '11.01-ALPN' AND document_no = (SELECT doc FROM d)
    UNION
    SELECT period_end, replace(company, '_', '.') AS company, customer_no, document_no, balance, due_aged_days, invoice_aged_days
    FROM ar_aging_legacy WHERE replace(company, '_', '.') = '11.01-ALPN' AND document_no = (SELECT doc FROM d)
)
SELECT r.*, b.short_label
FROM r LEFT JOIN aging_bucket b
  ON trim(replace(b.company, '_', '.')) = r.company AND r.due_aged_days >= b.from_days AND r.due_aged_days < b.to_days
