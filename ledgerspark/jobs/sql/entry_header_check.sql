WITH e AS (SELECT DISTINCT company, entry_no, closed_by_amount FROM ledger_entry WHERE is_open = 0),
t AS (
    SELECT e.company, e.entry_no,
           CAST(coalesce((SELECT sum(amount) FROM ledger_detail d WHERE d.company = e.company AND d.entry_no = e.entry_no
                          AND d.entry_type = 1), 0) AS DECIMAL(18,2)) AS initial,
           CAST(coalesce((SELECT sum(amount) FROM ledger_detail d WHERE d.company = e.company AND d.entry_no = e.entry_no
                          AND d.entry_type = 2), 0) AS DECIMAL(18,2)) AS applied,
           e.closed_by_amount
    FROM e
)
SELECT company, entry_no, initial, applied, closed_by_amount, CAST(closed_by_amount - applied AS DECIMAL(18,2)) AS gap
FROM t WHERE closed_by_amount - applied <> 0
