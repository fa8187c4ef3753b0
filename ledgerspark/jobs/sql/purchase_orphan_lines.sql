SELECT 'line' AS side, l.company, l.invoice_no, count(*) AS lines, CAST(sum(l.amount) AS DECIMAL(18,2)) AS amount
FROM purchase_line l
WHERE NOT EXISTS (SELECT 1 FROM purchase_header h WHERE h.company = l.company AND h.invoice_no = l.invoice_no)
GROUP BY 1, 2, 3
UNION ALL
SELECT DISTINCT 'header', h.company, h.invoice_no, 0, CAST(NULL AS DECIMAL(18,2))
FROM purchase_header h
WHERE NOT EXISTS (SELECT 1 FROM purchase_line l WHERE h.company = l.company AND h.invoice_no = l.invoice_no)
