-- Purchase invoice lines joined to headers, companies and document types.
WITH doc_type(code, label) AS (
    VALUES (0, ''), (1, 'Payment'), (2, 'Invoice'), (3, 'Credit Memo'), (4, 'Finance Charge Memo'),
           (5, 'Reminder'), (6, 'Refund')
)
SELECT h.company, c.name AS company_name, h.invoice_no, t.label AS document_type,
       CAST(h.posting_date AS DATE) AS posting_date, h.vendor_no, h.vendor_name, h.vendor_invoice_no,
       CAST(h.due_date AS DATE) AS due_date, h.po_no, h.description AS header_description, l.line_no,
       l.quantity, l.amount, l.account, l.entity_code, l.project_code, l.description AS line_description,
       l.po_no AS line_po_no, l.po_line_no AS line_po_line_no
FROM purchase_header h
JOIN purchase_line l ON l.company = h.company AND l.invoice_no = h.invoice_no
JOIN company_setup c ON c.company = h.company
JOIN doc_type t ON t.code = h.applies_to_doc_type
