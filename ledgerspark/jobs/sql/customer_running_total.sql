-- Row-by-row running sums per customer in entry order.
SELECT replace(company, '_', '.') AS company, customer_no, detail_no, entry_no, entry_type,
       CAST(posting_date AS DATE) AS posting_date, amount,
       CAST(sum(amount) OVER w AS DECIMAL(18,2)) AS running_balance,
       CAST(sum(amount_lcy) OVER w AS DECIMAL(18,2)) AS running_balance_lcy
FROM ledger_detail
WINDOW w AS (PARTITION BY replace(company, '_', '.'), customer_no
             ORDER BY entry_no, entry_type, CAST(posting_date AS DATE), detail_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
