-- uses: ar_aging_snapshot
SELECT company, customer_no, entry_no, document_no, due_date,
       CAST(sum(balance) AS DECIMAL(18,2)) AS balance, CAST(sum(balance_lcy) AS DECIMAL(18,2)) AS balance_lcy,
       CAST(max(-due_aged_days) AS INTEGER) AS days_overdue
FROM ar_aging_snapshot
WHERE period_end = DATE '2026-10-14'
GROUP BY company, customer_no, entry_no, document_no, due_date
