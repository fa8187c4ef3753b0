-- uses: hierarchy_edges
SELECT DISTINCT a.company, a.account, last_day(a.period_end) AS period_end
FROM (SELECT DISTINCT company, account, period_end FROM gl_account_archive) a
LEFT JOIN (SELECT DISTINCT child_code FROM hierarchy_edges) m ON m.child_code = a.account
WHERE m.child_code IS NULL
