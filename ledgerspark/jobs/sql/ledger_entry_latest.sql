-- The latest load of each entry header, ties by closing date then open flag 0.
SELECT DISTINCT entry_no, company, customer_no, document_no, posting_date, document_date, due_date, currency,
       is_open, closed_at, closed_by_amount, closed_by_amount_lcy, positive, loaded_at
FROM (
    SELECT *, rank() OVER (PARTITION BY company, entry_no
                           ORDER BY loaded_at DESC, closed_at DESC NULLS LAST, is_open ASC) AS rk
    FROM ledger_entry
)
WHERE rk = 1
