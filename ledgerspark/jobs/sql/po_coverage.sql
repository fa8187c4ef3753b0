-- uses: purchase_invoice_detail
WITH g AS (
    SELECT company, last_day(posting_date) AS posting_month, invoice_no, po_no, sum(amount) AS amount
    FROM purchase_invoice_detail GROUP BY 1, 2, 3, 4
), t AS (
    SELECT company, posting_month, count(invoice_no) AS invoices,
           sum(CASE WHEN po_no IS NOT NULL THEN 1 ELSE 0 END) AS invoices_with_po,
           CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
           CAST(sum(CASE WHEN po_no IS NOT NULL THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS amount_with_po
    FROM g GROUP BY 1, 2
)
SELECT company, posting_month, invoices, CAST(invoices_with_po AS BIGINT) AS invoices_with_po, total_amount,
       amount_with_po,
       CASE WHEN invoices = 0 THEN 0.0 ELSE CAST(invoices_with_po AS DOUBLE) / invoices END AS invoice_ratio,
       CASE WHEN amount_with_po IS NULL OR total_amount IS NULL THEN NULL
            WHEN total_amount = 0 THEN 0.0
            ELSE CAST(amount_with_po AS DOUBLE) / CAST(total_amount AS DOUBLE) END AS amount_ratio
FROM t
