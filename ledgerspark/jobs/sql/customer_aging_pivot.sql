-- uses: ar_aging_snapshot
SELECT period_end, replace(company, '_', '.') AS company, customer_no,
       CAST(coalesce(sum(balance) FILTER (WHERE due_aged_days >= 0), 0) AS DECIMAL(18,2)) AS current,
       CAST(coalesce(sum(balance) FILTER (WHERE due_aged_days BETWEEN -30 AND -1), 0) AS DECIMAL(18,2)) AS d1_30,
       CAST(coalesce(sum(balance) FILTER (WHERE due_aged_days BETWEEN -60 AND -31), 0) AS DECIMAL(18,2)) AS d31_60,
       CAST(coalesce(sum(balance) FILTER (WHERE due_aged_days BETWEEN -90 AND -61), 0) AS DECIMAL(18,2)) AS d61_90,
       CAST(coalesce(sum(balance) FILTER (WHERE due_aged_days < -90), 0) AS DECIMAL(18,2)) AS over_90,
       CAST(coalesce(sum(balance) FILTER (WHERE due_aged_days IS NULL), 0) AS DECIMAL(18,2)) AS no_due,
       CAST(coalesce(sum(balance), 0) AS DECIMAL(18,2)) AS total
FROM ar_aging_snapshot
GROUP BY 1, 2, 3
