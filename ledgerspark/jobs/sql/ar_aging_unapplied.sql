-- Documents with no payment movement, aged over every month end while open.
WITH periods AS (
    SELECT max(day) AS pe
    FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2026-10-14', INTERVAL 1 DAY)) AS DATE) AS day)
    GROUP BY year(day), month(day)
),
base AS (
    SELECT coalesce(d.company, h.company) AS company, coalesce(d.customer_no, h.customer_no) AS customer_no,
           coalesce(d.document_no, h.document_no) AS document_no, coalesce(d.entry_no, h.entry_no) AS entry_no,
           coalesce(d.currency, h.currency) AS currency,
           coalesce(CAST(d.posting_date AS DATE), CAST(h.posting_date AS DATE)) AS posting_date,
           CAST(h.document_date AS DATE) AS document_date,
           coalesce(CAST(d.initial_due_date AS DATE), CAST(h.due_date AS DATE)) AS due_date,
           h.is_open, CAST(h.closed_at AS DATE) AS closed_at,
           sum(d.amount) AS amount, sum(d.amount_lcy) AS amount_lcy, sum(d.debit) AS debit, sum(d.debit_lcy) AS debit_lcy
    FROM ledger_detail d LEFT JOIN ledger_entry h ON h.company = d.company AND h.entry_no = d.entry_no
    WHERE NOT EXISTS (SELECT 1 FROM ledger_detail p WHERE p.entry_type = 2 AND p.company = d.company
                      AND p.document_no = d.document_no AND p.entry_no = d.entry_no)
    GROUP BY ALL
)
SELECT p.pe AS period_end, b.entry_no, replace(b.company, '_', '.') AS company, b.customer_no, b.document_no,
       b.currency, b.posting_date, b.document_date, b.due_date,
       CAST(b.debit_lcy AS DECIMAL(18,2)) AS invoice_amount_lcy, CAST(b.debit AS DECIMAL(18,2)) AS invoice_amount,
       CAST(b.amount_lcy AS DECIMAL(18,2)) AS balance_lcy, CAST(b.amount AS DECIMAL(18,2)) AS balance,
       CAST(date_diff('day', p.pe, b.due_date) AS INTEGER) AS due_aged_days,
       CAST(date_diff('day', p.pe, b.document_date) AS INTEGER) AS invoice_aged_days
FROM base b CROSS JOIN periods p
WHERE b.posting_date <= p.pe AND (b.is_open = 1 OR b.closed_at = DATE '1753-01-01' OR b.closed_at >= p.pe)
