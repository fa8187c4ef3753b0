WITH c AS (SELECT * FROM sheet_cell WHERE sheet = 'RU'),
hdr AS (SELECT file, col_no, value AS header FROM c WHERE row_no = 4),
kept AS (SELECT file, count(*) AS n FROM hdr WHERE header IS NOT NULL AND header <> '' AND lower(header) NOT LIKE '%unnamed%' GROUP BY file),
acct AS (SELECT file, min(col_no) AS account_col FROM hdr WHERE header = 'Account' GROUP BY file),
files AS (SELECT file, max(row_no) AS last_row FROM c GROUP BY file),
grid AS (SELECT file, CAST(unnest(range(5, last_row + 1)) AS INTEGER) AS row_no FROM files),
cut AS (
    SELECT g.file, min(g.row_no) FILTER (WHERE a.value IS NULL) AS cut_row
    FROM grid g LEFT JOIN acct ac ON ac.file = g.file
    LEFT JOIN c a ON a.file = g.file AND a.row_no = g.row_no AND a.col_no = ac.account_col
    GROUP BY g.file
)
SELECT f.file, CAST(coalesce(k.n, 0) AS BIGINT) AS columns_kept,
       CAST(CASE WHEN cut.cut_row IS NULL THEN greatest(f.last_row - 4, 0) ELSE cut.cut_row - 5 END AS BIGINT) AS rows_kept,
       CAST(cut.cut_row AS INTEGER) AS cut_row,
       CAST(CASE WHEN cut.cut_row IS NULL THEN 0 ELSE f.last_row - cut.cut_row + 1 END AS BIGINT) AS rows_dropped
FROM files f LEFT JOIN kept k ON k.file = f.file LEFT JOIN cut ON cut.file = f.file
