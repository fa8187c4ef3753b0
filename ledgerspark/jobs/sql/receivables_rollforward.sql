-- Every customer crossed with every month, each amount summed from the movements themselves.
WITH d AS (
    SELECT replace(company, '_', '.') AS company, customer_no, last_day(posting_date) AS month, entry_type, amount_lcy
    FROM (SELECT DISTINCT * FROM ledger_detail) WHERE CAST(posting_date AS DATE) <= DATE '2026-09-30'
), months AS (
    SELECT last_day(CAST(unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS DATE)) AS pe
), sums AS (
    SELECT company, customer_no, month, sum(amount_lcy) AS amount,
           coalesce(sum(amount_lcy) FILTER (WHERE entry_type = 1), 0) AS initial,
           coalesce(sum(amount_lcy) FILTER (WHERE entry_type = 2), 0) AS applied,
           coalesce(sum(amount_lcy) FILTER (WHERE entry_type IS NULL OR entry_type NOT IN (1, 2)), 0) AS adjusted
    FROM d GROUP BY ALL
), grid AS (
    SELECT c.company, c.customer_no, pe
    FROM (SELECT company, customer_no, min(month) AS first FROM sums GROUP BY ALL) c JOIN months ON pe >= c.first
), carried AS (
    SELECT g.company, g.customer_no, g.pe, s.month, coalesce(s.initial, 0) AS initial, coalesce(s.applied, 0) AS applied,
           coalesce(s.adjusted, 0) AS adjusted,
           sum(coalesce(s.amount, 0)) OVER (PARTITION BY g.company, g.customer_no ORDER BY g.pe) AS closing
    FROM grid g LEFT JOIN sums s ON s.company = g.company AND s.customer_no IS NOT DISTINCT FROM g.customer_no AND s.month = g.pe
)
SELECT company, customer_no, pe AS period_end, closing - initial - applied - adjusted AS opening, initial, applied, adjusted, closing
FROM carried WHERE month IS NOT NULL OR closing <> 0
