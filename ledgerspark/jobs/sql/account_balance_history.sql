-- One row per archive day, numbered versions by comparing with the day before.
WITH days AS (
    SELECT company, account, period_end, CAST(archive_date AS DATE) AS day, net_change, balance
    FROM gl_account_archive WHERE account_type = 'Posting'
    QUALIFY row_number() OVER (PARTITION BY company, account, period_end, CAST(archive_date AS DATE)
                               ORDER BY archive_date DESC, archive_id DESC) = 1
), marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR net_change IS DISTINCT FROM lag(net_change) OVER w
                        OR balance IS DISTINCT FROM lag(balance) OVER w THEN 1 ELSE 0 END AS begins
    FROM days WINDOW w AS (PARTITION BY company, account, period_end ORDER BY day)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY company, account, period_end ORDER BY day) AS version FROM marked
), versions AS (
    SELECT company, account, period_end, CAST(version AS INTEGER) AS version, min(day) AS valid_from,
           arg_min(struct_pack(n := net_change, b := balance), day) AS v
    FROM numbered GROUP BY ALL
)
SELECT a.company, a.account, a.period_end, a.version, a.valid_from, b.valid_from AS valid_to, a.v.n AS net_change,
       a.v.b AS balance, a.v.b - c.v.b AS balance_change
FROM versions a
LEFT JOIN versions b ON b.company = a.company AND b.account = a.account
    AND b.period_end IS NOT DISTINCT FROM a.period_end AND b.version = a.version + 1
LEFT JOIN versions c ON c.company = a.company AND c.account = a.account
    AND c.period_end IS NOT DISTINCT FROM a.period_end AND c.version = a.version - 1
