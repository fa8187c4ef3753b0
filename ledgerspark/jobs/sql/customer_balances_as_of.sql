-- Movements of entries open at each month end, summed per customer.
WITH periods AS (
    SELECT max(day) AS pe
    FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2026-10-14', INTERVAL 1 DAY)) AS DATE) AS day)
    GROUP BY year(day), month(day)
)
SELECT p.pe AS period_end, replace(d.company, '_', '.') AS company, h.customer_no,
       CAST(sum(d.amount) AS DECIMAL(18,2)) AS balance, CAST(sum(d.amount_lcy) AS DECIMAL(18,2)) AS balance_lcy,
       count(DISTINCT d.entry_no) AS entries
FROM ledger_detail d
JOIN ledger_entry h ON h.company = d.company AND h.entry_no = d.entry_no
CROSS JOIN periods p
WHERE CAST(d.posting_date AS DATE) <= p.pe
  AND (CAST(h.closed_at AS DATE) >= p.pe OR CAST(h.closed_at AS DATE) = DATE '1753-01-01')
GROUP BY 1, 2, 3
