SELECT 'ledger_detail' AS table_name, company, detail_no AS key_no, count(*) AS copies,
       count(DISTINCT d) = 1 AS identical
FROM ledger_detail d GROUP BY company, detail_no HAVING count(*) > 1
UNION ALL
SELECT 'ledger_entry', company, entry_no, count(*), count(DISTINCT h) = 1
FROM ledger_entry h GROUP BY company, entry_no HAVING count(*) > 1
