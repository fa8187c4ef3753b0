-- Running balance per entry within each month end before its closing date.
WITH periods AS (
    SELECT max(day) AS pe
    FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2026-10-14', INTERVAL 1 DAY)) AS DATE) AS day)
    GROUP BY year(day), month(day)
),
base AS (
    SELECT coalesce(d.company, h.company) AS company, coalesce(d.customer_no, h.customer_no) AS customer_no,
           coalesce(d.document_no, h.document_no) AS document_no, coalesce(d.entry_no, h.entry_no) AS entry_no,
           CAST(d.posting_date AS DATE) AS posting_date, CAST(h.closed_at AS DATE) AS closed_at,
           sum(d.amount) AS amount, sum(d.amount_lcy) AS amount_lcy
    FROM ledger_detail d LEFT JOIN ledger_entry h ON h.company = d.company AND h.entry_no = d.entry_no
    GROUP BY ALL
)
SELECT p.pe AS period_end, b.company, b.customer_no, b.document_no, b.entry_no, b.posting_date,
       CAST(b.amount AS DECIMAL(18,2)) AS amount, CAST(b.amount_lcy AS DECIMAL(18,2)) AS amount_lcy,
       CAST(sum(b.amount) OVER w AS DECIMAL(18,2)) AS running_balance,
       CAST(sum(b.amount_lcy) OVER w AS DECIMAL(18,2)) AS running_balance_lcy
FROM base b CROSS JOIN periods p
WHERE b.posting_date <= p.pe AND p.pe < b.closed_at
WINDOW w AS (PARTITION BY p.pe, b.company, b.entry_no ORDER BY b.posting_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
