SELECT * FROM gl_account_archive WHERE statement = 'Balance Sheet' AND account_type = 'Posting'
