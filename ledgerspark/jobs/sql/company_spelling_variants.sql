SELECT 'ledger_detail' AS table_name, company, replace(company, '_', '.') AS normalised, count(*) AS rows FROM ledger_detail GROUP BY company
UNION ALL SELECT 'ledger_entry', company, replace(company, '_', '.'), count(*) FROM ledger_entry GROUP BY company
UNION ALL SELECT 'sales_invoice', company, replace(company, '_', '.'), count(*) FROM sales_invoice GROUP BY company
UNION ALL SELECT 'aging_bucket', company, replace(company, '_', '.'), count(*) FROM aging_bucket GROUP BY company
