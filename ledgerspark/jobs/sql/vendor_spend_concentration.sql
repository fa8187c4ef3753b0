-- uses: purchase_invoice_detail
WITH v AS (
    SELECT company, last_day(posting_date) AS posting_month, vendor_no,
           CAST(sum(amount) AS DECIMAL(18,2)) AS spend,
           CAST(sum(CASE WHEN po_no IS NOT NULL THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS spend_with_po,
           count(DISTINCT invoice_no) AS invoices
    FROM purchase_invoice_detail GROUP BY 1, 2, 3
)
SELECT company, posting_month, vendor_no, invoices, spend, spend_with_po,
       CASE WHEN spend IS NULL OR sum(spend) OVER w IS NULL THEN NULL WHEN sum(spend) OVER w = 0 THEN 0.0
            ELSE CAST(spend AS DOUBLE) / CAST(sum(spend) OVER w AS DOUBLE) END AS spend_share,
       CASE WHEN spend_with_po IS NULL OR spend IS NULL THEN NULL WHEN spend = 0 THEN 0.0
            ELSE CAST(spend_with_po AS DOUBLE) / CAST(spend AS DOUBLE) END AS po_share
FROM v
WINDOW w AS (PARTITION BY company, posting_month)
