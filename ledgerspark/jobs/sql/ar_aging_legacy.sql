-- Legacy aging: month ends before the as-of month plus the as-of date, with
-- correlated "first match" lookups for the invoice due date and the bands.
WITH periods AS (
    SELECT max(day) AS pe
    FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2026-10-15', INTERVAL 1 DAY)) AS DATE) AS day)
    GROUP BY year(day), month(day)
),
v AS (
    SELECT d.entry_no, replace(d.company, '_', '.') AS company, d.customer_no, h.document_no,
           CAST(h.posting_date AS DATE) AS posting_date, CAST(h.document_date AS DATE) AS document_date,
           CAST(d.posting_date AS DATE) AS detail_posting_date, CAST(h.closed_at AS DATE) AS closed_at,
           h.is_open, d.currency, CAST(d.initial_due_date AS DATE) AS initial_due_date,
           d.amount, d.amount_lcy, d.debit, d.debit_lcy
    FROM ledger_detail d JOIN ledger_entry h ON h.company = d.company AND h.entry_no = d.entry_no
),
grouped AS (
    SELECT p.pe AS period_end, v.entry_no, v.company, v.customer_no, v.document_no, v.posting_date,
           v.document_date, v.currency AS raw_currency, v.initial_due_date, g.lcy_code,
           sum(v.debit_lcy) AS debit_lcy, sum(v.debit) AS debit, sum(v.amount_lcy) AS amount_lcy,
           sum(v.amount) AS amount
    FROM periods p
    CROSS JOIN v
    LEFT JOIN company_setup g ON replace(g.company, '_', '.') = v.company
    WHERE (p.pe <> DATE '2026-10-15' AND v.detail_posting_date <= p.pe
           AND (v.closed_at >= p.pe OR v.closed_at = DATE '1753-01-01'))
       OR (p.pe = DATE '2026-10-15' AND v.is_open = 1)
    GROUP BY ALL
    HAVING sum(v.amount) <> 0
),
dued AS (
    SELECT g.*,
           CASE WHEN g.initial_due_date = DATE '1753-01-01'
                THEN (SELECT min(CAST(si.due_date AS DATE)) FROM sales_invoice si
                      WHERE replace(si.company, '_', '.') = g.company AND si.invoice_no = g.document_no)
                ELSE g.initial_due_date END AS due_date
    FROM grouped g
),
aged AS (
    SELECT *, CAST(date_diff('day', period_end, due_date) AS INTEGER) AS due_aged_days,
           CAST(date_diff('day', period_end, document_date) AS INTEGER) AS invoice_aged_days
    FROM dued
)
SELECT CAST(row_number() OVER (ORDER BY period_end, company, entry_no) AS BIGINT) AS summary_key,
       period_end, entry_no, company, customer_no, document_no, lcy_code AS currency_lcy, posting_date,
       CASE WHEN raw_currency = '' THEN lcy_code ELSE raw_currency END AS currency,
       document_date, due_date,
       CAST(debit_lcy AS DECIMAL(18,2)) AS invoice_amount_lcy, CAST(debit AS DECIMAL(18,2)) AS invoice_amount,
       CAST(amount_lcy AS DECIMAL(18,2)) AS balance_lcy, CAST(amount AS DECIMAL(18,2)) AS balance,
       due_aged_days, invoice_aged_days,
       (SELECT min(b.bucket_id) FROM aging_bucket b WHERE b.bucket_type = 1 AND b.company = a.company
          AND a.due_aged_days BETWEEN b.from_days AND b.to_days) AS bucket_by_due,
       (SELECT min(b.bucket_id) FROM aging_bucket b WHERE b.bucket_type = 1 AND b.company = a.company
          AND a.invoice_aged_days BETWEEN b.from_days AND b.to_days) AS bucket_by_invoice
FROM aged a
