-- Distinct entries cross-joined with the month ends and filtered.
WITH periods AS (
    SELECT max(day) AS pe
    FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2026-10-14', INTERVAL 1 DAY)) AS DATE) AS day)
    GROUP BY year(day), month(day)
),
e AS (
    SELECT DISTINCT company, entry_no, CAST(posting_date AS DATE) AS posting_date, CAST(closed_at AS DATE) AS closed_at
    FROM ledger_entry
)
SELECT e.company, e.entry_no, p.pe AS period_end, e.posting_date, e.closed_at
FROM e CROSS JOIN periods p
WHERE e.posting_date <= p.pe AND (e.closed_at >= p.pe OR e.closed_at = DATE '1753-01-01')
