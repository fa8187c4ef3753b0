-- Configured bands plus the template's bands for every ledger company without any.
WITH companies AS (SELECT DISTINCT replace(company, '_', '.') AS company FROM ledger_detail),
missing AS (
    SELECT company FROM companies
    EXCEPT
    SELECT company FROM aging_bucket
)
SELECT bucket_id, bucket_type, company, short_label, due_label, invoice_label, from_days, to_days,
       due_direction, invoice_direction
FROM aging_bucket
UNION
SELECT t.bucket_id, t.bucket_type, m.company, t.short_label, t.due_label, t.invoice_label, t.from_days,
       t.to_days, t.due_direction, t.invoice_direction
FROM missing m CROSS JOIN (SELECT * FROM aging_bucket WHERE company = '11.01-ALPN') t
