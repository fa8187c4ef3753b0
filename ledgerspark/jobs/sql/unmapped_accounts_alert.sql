-- uses: hierarchy_edges, account_balance_latest
WITH active AS (SELECT DISTINCT company, account FROM gl_account_archive WHERE period_end = DATE '2026-09-30')
SELECT a.company, a.account, f.first_active, f.first_active = DATE '2026-09-30' AS is_new, l.net_change, l.balance
FROM active a
JOIN (SELECT company, account, min(period_end) AS first_active FROM gl_account_archive GROUP BY ALL) f
    ON f.company = a.company AND f.account = a.account
LEFT JOIN account_balance_latest l
    ON l.company = a.company AND l.account = a.account AND l.period_end = DATE '2026-09-30'
WHERE NOT EXISTS (SELECT 1 FROM hierarchy_edges e WHERE e.child_code = a.account)
