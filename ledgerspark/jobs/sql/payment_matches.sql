-- Invoice rows paired with payment rows of the same entry; settlement from the header.
WITH h AS (SELECT DISTINCT company, entry_no, CAST(closed_at AS DATE) AS closed_at FROM ledger_entry)
SELECT i.company, i.entry_no, i.customer_no, i.document_no AS invoice_document_no,
       CAST(i.posting_date AS DATE) AS invoice_posting_date, i.amount AS invoice_amount,
       p.document_no AS payment_document_no, CAST(p.posting_date AS DATE) AS payment_posting_date,
       p.amount AS payment_amount,
       CASE WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.company = i.company AND h.entry_no = i.entry_no)
              OR (SELECT max(CASE WHEN h.closed_at = DATE '1753-01-01' THEN 1 ELSE 0 END) FROM h
                  WHERE h.company = i.company AND h.entry_no = i.entry_no) = 1
            THEN CAST(p.posting_date AS DATE)
            ELSE (SELECT max(h.closed_at) FROM h WHERE h.company = i.company AND h.entry_no = i.entry_no) END AS settled
FROM ledger_detail i
JOIN ledger_detail p ON p.company = i.company AND p.entry_no = i.entry_no AND p.entry_type = 2
WHERE i.entry_type = 1
