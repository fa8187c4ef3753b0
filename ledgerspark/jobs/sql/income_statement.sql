-- uses: account_balance_latest, account_ancestors, hierarchy_edges
-- Every month joined to the activity of its own and the earlier year.
WITH covered AS (
    SELECT DISTINCT code, ancestor_code AS node FROM account_ancestors
    UNION SELECT child_code, child_code FROM hierarchy_edges WHERE child_code IS NOT NULL
    UNION SELECT parent_code, parent_code FROM hierarchy_edges WHERE parent_code IS NOT NULL
), names AS (
    SELECT code, min(name) AS name
    FROM (SELECT child_code AS code, child_name AS name FROM hierarchy_edges UNION ALL SELECT parent_code, parent_name FROM hierarchy_edges)
    WHERE code IS NOT NULL GROUP BY code
), b AS (
    SELECT l.company, c.node, last_day(l.period_end) AS month, l.net_change
    FROM account_balance_latest l LEFT JOIN covered c ON c.code = l.account
    WHERE l.statement = 'Income Statement' AND l.period_end IS NOT NULL
), months AS (
    SELECT last_day(CAST(unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS DATE)) AS pe
), sums AS (
    SELECT company, pe, node, coalesce(sum(net_change) FILTER (WHERE month = pe), 0) AS month_amount,
           coalesce(sum(net_change) FILTER (WHERE year(month) = year(pe)), 0) AS ytd_amount,
           coalesce(sum(net_change) FILTER (WHERE year(month) < year(pe) AND month(month) = month(pe)), 0) AS prior_month,
           coalesce(sum(net_change) FILTER (WHERE year(month) < year(pe)), 0) AS prior_ytd
    FROM months JOIN b ON year(month) IN (year(pe), year(pe) - 1) AND month(month) <= month(pe)
    GROUP BY ALL
)
SELECT company, pe AS period_end, node AS node_code, n.name AS node_name, month_amount, ytd_amount, prior_month, prior_ytd
FROM sums LEFT JOIN names n ON n.code = sums.node
