WITH e AS (SELECT DISTINCT company, entry_no, is_open, closed_at, posting_date FROM ledger_entry),
b AS (
    SELECT e.*, coalesce((SELECT sum(d.amount) FROM ledger_detail d
                          WHERE d.company = e.company AND d.entry_no = e.entry_no), 0) AS balance
    FROM e
), t AS (
    SELECT company, entry_no, is_open, closed_at, posting_date, CAST(balance AS DECIMAL(18,2)) AS balance,
           CASE WHEN closed_at IS NULL THEN 'null_close'
                WHEN is_open = 1 AND closed_at <> TIMESTAMP '1753-01-01' THEN 'open_with_close'
                WHEN is_open = 0 AND closed_at = TIMESTAMP '1753-01-01' THEN 'closed_without_close'
                WHEN closed_at <> TIMESTAMP '1753-01-01' AND closed_at < posting_date THEN 'closed_before_posting'
                WHEN is_open = 1 AND balance = 0 THEN 'open_zero_balance'
                WHEN is_open = 0 AND balance <> 0 THEN 'closed_with_balance' END AS issue
    FROM b
)
SELECT * FROM t WHERE issue IS NOT NULL
