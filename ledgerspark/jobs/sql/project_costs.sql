WITH l AS (
    SELECT l.company, last_day(h.posting_date) AS month_end, l.project_code, l.amount
    FROM (SELECT DISTINCT * FROM purchase_line WHERE amount IS NOT NULL) l
    JOIN (SELECT DISTINCT company, invoice_no, posting_date FROM purchase_header) h ON h.company = l.company AND h.invoice_no = l.invoice_no
), g AS (
    SELECT company, month_end, project_code, CAST(sum(amount) * 100 AS HUGEINT) AS direct FROM l GROUP BY ALL
), base AS (
    SELECT company, month_end, coalesce(sum(direct) FILTER (WHERE project_code IS NULL), 0)::HUGEINT AS unbooked,
           (sum(direct) FILTER (WHERE project_code IS NOT NULL AND direct > 0))::HUGEINT AS shares
    FROM g GROUP BY ALL
), cut AS (
    SELECT g.*, unbooked, shares, (abs(unbooked) * direct) // shares AS share, (abs(unbooked) * direct) % shares AS lost
    FROM g JOIN base USING (company, month_end) WHERE project_code IS NOT NULL AND direct > 0
), dealt AS (
    SELECT company, month_end, project_code,
           sign(unbooked) * (share + CASE WHEN row_number() OVER (PARTITION BY company, month_end ORDER BY lost DESC, project_code)
                                  <= abs(unbooked) - sum(share) OVER (PARTITION BY company, month_end) THEN 1 ELSE 0 END) AS shared
    FROM cut
), every AS (
    SELECT g.company, g.month_end, g.project_code, g.direct, coalesce(d.shared, 0) AS shared
    FROM g LEFT JOIN dealt d ON d.company = g.company AND d.month_end = g.month_end AND d.project_code = g.project_code
    WHERE g.project_code IS NOT NULL
    UNION ALL
    SELECT g.company, g.month_end, NULL, 0, g.direct FROM g JOIN base USING (company, month_end)
    WHERE g.project_code IS NULL AND shares IS NULL
)
SELECT company, month_end, project_code, CAST(direct AS DECIMAL(18, 0)) * 0.01 AS direct, CAST(shared AS DECIMAL(18, 0)) * 0.01 AS shared,
       CAST(direct + shared AS DECIMAL(18, 0)) * 0.01 AS total
FROM every
