-- uses: clean_sheets, account_balance_latest
WITH cells AS (
    SELECT trim(a.value, ' ') AS account, last_day(TRY_CAST(left(c.header, 10) AS DATE)) AS period_end,
           round(TRY_CAST(trim(c.value, ' ') AS DECIMAL(30, 12)), 2) AS amount
    FROM clean_sheets c JOIN clean_sheets a ON a.file = c.file AND a.row_no = c.row_no AND a.header = 'Account'
    WHERE regexp_full_match(c.header, '[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00')
      AND regexp_full_match(trim(c.value, ' '), '-?[0-9]+([.][0-9]+)?')
), plan AS (
    SELECT account, period_end, sum(amount) AS planned FROM cells WHERE period_end IS NOT NULL GROUP BY ALL
), actual AS (
    SELECT account, last_day(period_end) AS period_end, sum(net_change) AS actual
    FROM account_balance_latest WHERE period_end IS NOT NULL GROUP BY ALL
)
SELECT coalesce(p.account, a.account) AS account, coalesce(p.period_end, a.period_end) AS period_end, planned, actual,
       coalesce(actual, 0) - coalesce(planned, 0) AS variance
FROM plan p FULL JOIN actual a ON a.account = p.account AND a.period_end = p.period_end
WHERE coalesce(p.period_end, a.period_end) IN (SELECT period_end FROM plan)
