-- All pairs of each vendor's invoices.
WITH i AS (
    SELECT h.company, h.invoice_no, h.vendor_no, upper(regexp_replace(h.vendor_invoice_no, '[^0-9A-Za-z]', '', 'g')) AS number,
           CAST(h.posting_date AS DATE) AS posted, t.total
    FROM purchase_header h
    LEFT JOIN (SELECT company, invoice_no, sum(amount) AS total FROM (SELECT DISTINCT * FROM purchase_line) GROUP BY ALL) t
        ON t.company = h.company AND t.invoice_no = h.invoice_no
)
SELECT DISTINCT a.vendor_no, a.company AS first_company, a.invoice_no AS first_invoice_no, b.company AS second_company,
       b.invoice_no AS second_invoice_no, a.number = b.number AND a.number <> '' AS same_number,
       CAST(b.posted - a.posted AS INTEGER) AS days_apart, a.total AS first_total, b.total AS second_total
FROM i a JOIN i b ON b.vendor_no = a.vendor_no AND (a.posted, a.company, a.invoice_no) < (b.posted, b.company, b.invoice_no)
WHERE (a.number = b.number AND a.number <> '')
   OR (sign(a.total) = sign(b.total) AND a.total <> 0 AND b.posted - a.posted <= 60
       AND abs(a.total - b.total) * 100 <= greatest(abs(a.total), abs(b.total)))
