-- Remaining amounts of the entries open on 2026-10-15.
WITH e AS (
    SELECT DISTINCT replace(company, '_', '.') AS company, customer_no, entry_no, CAST(posting_date AS DATE) AS posted,
           CAST(due_date AS DATE) AS due, CAST(closed_at AS DATE) AS closed
    FROM ledger_entry
    QUALIFY rank() OVER (PARTITION BY replace(company, '_', '.'), entry_no
                         ORDER BY loaded_at DESC, closed_at DESC NULLS LAST, is_open ASC) = 1
)
SELECT e.company, e.customer_no, e.entry_no, coalesce(due, posted) AS due, posted, sum(d.amount_lcy) AS remaining
FROM e JOIN (SELECT DISTINCT * FROM ledger_detail) d ON replace(d.company, '_', '.') = e.company AND d.entry_no = e.entry_no
WHERE posted <= DATE '2026-10-15' AND (closed = DATE '1753-01-01' OR closed > DATE '2026-10-15')
  AND CAST(d.posting_date AS DATE) <= DATE '2026-10-15'
GROUP BY ALL HAVING sum(d.amount_lcy) <> 0
