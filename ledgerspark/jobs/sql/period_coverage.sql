-- uses: ar_aging_snapshot, ar_aging_legacy
SELECT n.period_end AS new_period, o.period_end AS old_period
FROM (SELECT DISTINCT period_end FROM ar_aging_snapshot) n
FULL OUTER JOIN (SELECT DISTINCT period_end FROM ar_aging_legacy) o ON n.period_end = o.period_end
