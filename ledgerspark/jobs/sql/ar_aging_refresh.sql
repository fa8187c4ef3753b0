-- uses: ar_aging_snapshot
SELECT * FROM ar_aging_snapshot
