SELECT company, account, period_end, statement, archive_date, net_change, balance
FROM (
    SELECT *, row_number() OVER (PARTITION BY company, account, period_end
                                 ORDER BY archive_date DESC, archive_id DESC) AS rn
    FROM gl_account_archive WHERE account_type = 'Posting'
) WHERE rn = 1
