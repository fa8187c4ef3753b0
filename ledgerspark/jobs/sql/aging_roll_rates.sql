-- uses: ledger_entry_latest, open_entry_periods
-- Items of all month ends, joined to those of the month end before.
WITH d AS (
    SELECT replace(company, '_', '.') AS company, entry_no, CAST(posting_date AS DATE) AS posted, amount_lcy
    FROM (SELECT DISTINCT * FROM ledger_detail)
), open_now AS (
    SELECT DISTINCT e.company, e.entry_no, e.due_date, p.period_end
    FROM ledger_entry_latest e
    JOIN open_entry_periods p ON p.company = e.company AND p.entry_no = e.entry_no
        AND p.posting_date = CAST(e.posting_date AS DATE) AND p.closed_at = CAST(e.closed_at AS DATE)
), items AS (
    SELECT o.company, o.entry_no, o.period_end, CAST(o.due_date AS DATE) - o.period_end AS age, sum(d.amount_lcy) AS balance
    FROM open_now o JOIN d ON d.company = replace(o.company, '_', '.') AND d.entry_no = o.entry_no AND d.posted <= o.period_end
    GROUP BY ALL HAVING sum(d.amount_lcy) <> 0
), ranged AS (
    SELECT *, CASE WHEN age IS NULL THEN 'no_due' WHEN age >= 0 THEN 'current' WHEN age >= -30 THEN 'd1_30'
                   WHEN age >= -60 THEN 'd31_60' WHEN age >= -90 THEN 'd61_90' ELSE 'over_90' END AS rng
    FROM items
), before AS (
    SELECT * REPLACE (least(last_day(period_end + 1), DATE '2026-10-14') AS period_end) FROM ranged
    WHERE period_end < DATE '2026-10-14'
)
SELECT coalesce(a.period_end, b.period_end) AS period_end, replace(coalesce(a.company, b.company), '_', '.') AS company,
       coalesce(b.rng, 'new') AS from_range, coalesce(a.rng, 'settled') AS to_range, count(*) AS items,
       sum(coalesce(b.balance, 0)) AS balance_from, sum(coalesce(a.balance, 0)) AS balance_to
FROM ranged a FULL JOIN before b ON b.company = a.company AND b.entry_no = a.entry_no AND b.period_end = a.period_end
GROUP BY ALL
