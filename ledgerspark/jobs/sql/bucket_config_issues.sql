-- Band pairs and covered days counted the plain way: a self-join and a day series.
WITH b AS (SELECT replace(company, '_', '.') AS company, bucket_type, bucket_id, short_label, due_label, invoice_label,
                  from_days, to_days, due_direction, invoice_direction FROM aging_bucket),
d AS (SELECT DISTINCT * FROM b),
dn AS (SELECT *, row_number() OVER () AS rid FROM d),
groups AS (SELECT company, bucket_type, count(*) AS total FROM b GROUP BY 1, 2),
ov AS (
    SELECT x.company, x.bucket_type, count(*) AS "overlaps" FROM dn x JOIN dn y
      ON x.company IS NOT DISTINCT FROM y.company AND x.bucket_type = y.bucket_type AND x.rid < y.rid
     AND x.from_days <= y.to_days AND y.from_days <= x.to_days
    GROUP BY 1, 2
),
span AS (SELECT company, bucket_type, min(from_days) AS lo, max(to_days) AS hi, count(*) AS n FROM d GROUP BY 1, 2),
days AS (SELECT company, bucket_type, unnest(range(lo, hi + 1)) AS day FROM span),
gp AS (
    SELECT s.company, s.bucket_type, count(*) AS gaps FROM days s
    WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.company IS NOT DISTINCT FROM s.company AND d.bucket_type = s.bucket_type
                      AND s.day BETWEEN d.from_days AND d.to_days)
    GROUP BY 1, 2
),
sh AS (
    SELECT company, bucket_type, count(*) AS shared_ids FROM
      (SELECT company, bucket_type, bucket_id FROM d GROUP BY 1, 2, 3 HAVING count(*) > 1) GROUP BY 1, 2
),
r AS (
    SELECT g.company, g.bucket_type, coalesce(ov."overlaps", 0) AS "overlaps", coalesce(gp.gaps, 0) AS gaps,
           g.total - s.n AS repeats, coalesce(sh.shared_ids, 0) AS shared_ids
    FROM groups g JOIN span s ON s.company IS NOT DISTINCT FROM g.company AND s.bucket_type = g.bucket_type
    LEFT JOIN ov ON ov.company IS NOT DISTINCT FROM g.company AND ov.bucket_type = g.bucket_type
    LEFT JOIN gp ON gp.company IS NOT DISTINCT FROM g.company AND gp.bucket_type = g.bucket_type
    LEFT JOIN sh ON sh.company IS NOT DISTINCT FROM g.company AND sh.bucket_type = g.bucket_type
)
SELECT company, bucket_type, CAST("overlaps" AS BIGINT) AS "overlaps", CAST(gaps AS BIGINT) AS gaps,
       CAST(repeats AS BIGINT) AS repeats, CAST(shared_ids AS BIGINT) AS shared_ids
FROM r WHERE "overlaps" <> 0 OR gaps <> 0 OR repeats <> 0 OR shared_ids <> 0
