-- uses: open_balances
-- Running totals of both sides, joined wherever their stretches overlap.
WITH laid AS (
    SELECT *, remaining > 0 AS invoice, abs(remaining) AS amount,
           sum(abs(remaining)) OVER (PARTITION BY company, customer_no, remaining > 0
               ORDER BY CASE WHEN remaining > 0 THEN due ELSE posted END, entry_no ROWS UNBOUNDED PRECEDING) AS stop
    FROM open_balances
), met AS (
    SELECT i.company, i.customer_no, i.entry_no AS invoice_entry_no, c.entry_no AS credit_entry_no,
           least(i.stop, c.stop) - greatest(i.stop - i.amount, c.stop - c.amount) AS amount
    FROM laid i JOIN laid c ON i.invoice AND NOT c.invoice AND c.company = i.company AND c.customer_no = i.customer_no
        AND least(i.stop, c.stop) > greatest(i.stop - i.amount, c.stop - c.amount)
), used AS (
    SELECT l.company, l.customer_no, l.entry_no, l.invoice, l.amount - coalesce(sum(m.amount), 0) AS unused
    FROM laid l LEFT JOIN met m ON m.company = l.company AND m.customer_no = l.customer_no
        AND CASE WHEN l.invoice THEN m.invoice_entry_no ELSE m.credit_entry_no END = l.entry_no
    GROUP BY l.company, l.customer_no, l.entry_no, l.invoice, l.amount
)
SELECT * FROM met
UNION ALL
SELECT company, customer_no, CASE WHEN invoice THEN entry_no END, CASE WHEN NOT invoice THEN entry_no END, unused
FROM used WHERE unused > 0
