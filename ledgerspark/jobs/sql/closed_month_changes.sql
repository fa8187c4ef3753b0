-- Every month end joined to all movements posted by then.
WITH m AS (
    SELECT replace(company, '_', '.') AS company, customer_no, CAST(posting_date AS DATE) AS posted, CAST(loaded_at AS DATE) AS loaded,
           amount_lcy
    FROM (SELECT DISTINCT * FROM ledger_detail)
), ends AS (
    SELECT last_day(CAST(unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS DATE)) AS pe
)
SELECT pe AS period_end, company, customer_no, coalesce(sum(amount_lcy) FILTER (WHERE loaded <= pe + 5), 0) AS reported,
       sum(amount_lcy) FILTER (WHERE loaded > pe + 5) AS late_amount, sum(amount_lcy) AS restated,
       count(*) FILTER (WHERE loaded > pe + 5) AS late_movements, max(loaded) FILTER (WHERE loaded > pe + 5) AS last_loaded
FROM ends JOIN m ON posted <= pe
GROUP BY ALL HAVING count(*) FILTER (WHERE loaded > pe + 5) > 0
