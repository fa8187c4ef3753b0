-- uses: hierarchy_edges, account_balance_latest, account_ancestors
WITH nodes AS (
    SELECT child_code AS code FROM hierarchy_edges WHERE child_code IS NOT NULL
    UNION SELECT parent_code FROM hierarchy_edges WHERE parent_code IS NOT NULL
), cover AS (
    SELECT code, ancestor_code AS node_code FROM account_ancestors
    UNION SELECT code, code FROM nodes
)
SELECT b.company, b.period_end, c.node_code, count(DISTINCT b.account) AS accounts,
       CAST(sum(b.balance) AS DECIMAL(18,2)) AS balance, CAST(sum(b.net_change) AS DECIMAL(18,2)) AS net_change
FROM account_balance_latest b JOIN cover c ON c.code = b.account
GROUP BY 1, 2, 3
