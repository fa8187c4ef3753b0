-- uses: ledger_entry_latest
WITH e AS (
    SELECT replace(company, '_', '.') AS company, entry_no, customer_no, CAST(posting_date AS DATE) AS posted,
           CAST(due_date AS DATE) AS due, CAST(closed_at AS DATE) AS closed
    FROM ledger_entry_latest WHERE positive = 1
), delays AS (
    SELECT company, customer_no, closed - due AS delay FROM e
    WHERE due IS NOT NULL AND closed > DATE '1753-01-01' AND closed <= DATE '2026-10-15'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY company, customer_no ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY company, customer_no) AS n,
           row_number() OVER (PARTITION BY company ORDER BY delay) AS company_place, count(*) OVER (PARTITION BY company) AS company_n
    FROM delays
), owed AS (
    SELECT e.company, e.customer_no, e.entry_no, coalesce(due, posted) AS due, sum(d.amount_lcy) AS remaining
    FROM e JOIN (SELECT DISTINCT * FROM ledger_detail) d ON replace(d.company, '_', '.') = e.company AND d.entry_no = e.entry_no
    WHERE posted <= DATE '2026-10-15' AND (closed = DATE '1753-01-01' OR closed > DATE '2026-10-15')
      AND CAST(d.posting_date AS DATE) <= DATE '2026-10-15'
    GROUP BY ALL HAVING sum(d.amount_lcy) > 0
), expected AS (
    SELECT o.company, o.remaining, greatest(DATE '2026-10-15', o.due + CAST(coalesce(c.delay, k.delay, 0) AS INTEGER)) AS day
    FROM owed o
    LEFT JOIN (SELECT * FROM ranked WHERE place = (n + 1) // 2) c ON c.company = o.company AND c.customer_no = o.customer_no
    LEFT JOIN (SELECT * FROM ranked WHERE company_place = (company_n + 1) // 2) k ON k.company = o.company
)
SELECT company, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS invoices, sum(remaining) AS expected_lcy
FROM expected GROUP BY ALL
