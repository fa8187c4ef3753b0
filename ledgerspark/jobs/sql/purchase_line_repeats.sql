SELECT company, invoice_no, line_no, count(*) AS copies,
       CAST(CASE WHEN count(amount) = count(*) AND min(amount) = max(amount) THEN (count(*) - 1) * min(amount) END
            AS DECIMAL(18,2)) AS extra_amount,
       count(DISTINCT l) = 1 AS identical
FROM purchase_line l GROUP BY 1, 2, 3 HAVING count(*) >= 2
