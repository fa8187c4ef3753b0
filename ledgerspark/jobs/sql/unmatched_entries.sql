-- uses: ar_aging_snapshot, ar_aging_legacy
WITH n AS (SELECT DISTINCT replace(company, '_', '.') AS company, entry_no FROM ar_aging_snapshot
           WHERE period_end = DATE '2026-04-30'),
o AS (SELECT DISTINCT replace(company, '_', '.') AS company, entry_no FROM ar_aging_legacy
      WHERE period_end = DATE '2026-04-30')
SELECT coalesce(n.company, o.company) AS company, n.entry_no AS entry_no_new, o.entry_no AS entry_no_old
FROM (SELECT *, true AS p FROM n) n
FULL OUTER JOIN (SELECT *, true AS p FROM o) o
  ON n.company IS NOT DISTINCT FROM o.company AND n.entry_no IS NOT DISTINCT FROM o.entry_no
WHERE n.p IS NULL OR o.p IS NULL
