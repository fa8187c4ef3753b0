-- uses: ar_aging_snapshot, ar_aging_legacy
SELECT * FROM ar_aging_snapshot n
WHERE n.period_end = DATE '2026-04-30' AND n.document_no IS NOT NULL
  AND n.document_no NOT IN (SELECT document_no FROM ar_aging_legacy WHERE period_end = DATE '2026-04-30'
                            AND document_no IS NOT NULL)
