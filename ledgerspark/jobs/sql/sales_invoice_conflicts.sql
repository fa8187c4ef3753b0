SELECT replace(company, '_', '.') AS company, invoice_no, count(*) AS rows,
       count(DISTINCT CAST(due_date AS DATE)) AS due_dates, count(DISTINCT currency) AS currencies
FROM sales_invoice GROUP BY 1, 2 HAVING count(*) >= 2
