-- Aging per posting date: keyed before the band joins, zero nets kept.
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
           CAST(h.document_date AS DATE) AS document_date, h.is_open, CAST(h.closed_at AS DATE) AS closed_at,
           coalesce(CAST(d.initial_due_date AS DATE), CAST(h.due_date AS DATE)) AS due_date,
           sum(d.amount) AS amount, sum(d.amount_lcy) AS amount_lcy, sum(d.debit) AS debit, sum(d.debit_lcy) AS debit_lcy
    FROM ledger_detail d LEFT JOIN ledger_entry h ON h.company = d.company AND h.entry_no = d.entry_no
    GROUP BY ALL
),
keyed AS (
    SELECT CAST(row_number() OVER (ORDER BY p.pe, b.company, b.entry_no) AS BIGINT) AS summary_key,
           p.pe AS period_end, b.*,
           CAST(date_diff('day', p.pe, b.due_date) AS INTEGER) AS due_aged_days,
           CAST(date_diff('day', p.pe, b.document_date) AS INTEGER) AS invoice_aged_days
    FROM base b CROSS JOIN periods p
    WHERE b.posting_date <= p.pe AND (b.closed_at >= p.pe OR b.closed_at = DATE '1753-01-01')
)
SELECT k.summary_key, k.period_end, k.entry_no, k.company, k.customer_no, k.document_no, k.currency,
       k.posting_date, k.document_date, k.due_date,
       CAST(k.debit_lcy AS DECIMAL(18,2)) AS invoice_amount_lcy, CAST(k.debit AS DECIMAL(18,2)) AS invoice_amount,
       CAST(k.amount_lcy AS DECIMAL(18,2)) AS balance_lcy, CAST(k.amount AS DECIMAL(18,2)) AS balance,
       k.due_aged_days, k.invoice_aged_days, du.bucket_id AS bucket_by_due, iv.bucket_id AS bucket_by_invoice
FROM keyed k
LEFT JOIN aging_bucket du ON replace(k.company, '_', '.') = replace(du.company, '_', '.')
 AND k.due_aged_days BETWEEN du.from_days AND du.to_days
LEFT JOIN aging_bucket iv ON replace(k.company, '_', '.') = replace(iv.company, '_', '.')
 AND k.invoice_aged_days BETWEEN iv.from_days AND iv.to_days
