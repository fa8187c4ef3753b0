WITH c AS (SELECT * FROM sheet_cell WHERE sheet = 'RU'),
hdr AS (SELECT file, col_no, value AS header FROM c WHERE row_no = 4),
kept AS (SELECT * FROM hdr WHERE header IS NOT NULL AND header <> '' AND lower(header) NOT LIKE '%unnamed%'),
acct AS (SELECT file, min(col_no) AS account_col FROM hdr WHERE header = 'Account' GROUP BY file),
files AS (SELECT file, max(row_no) AS last_row FROM c GROUP BY file),
grid AS (SELECT file, CAST(unnest(range(5, last_row + 1)) AS INTEGER) AS row_no FROM files),
cut AS (
    SELECT g.file, min(g.row_no) FILTER (WHERE a.value IS NULL) AS cut_row
    FROM grid g JOIN acct ac ON ac.file = g.file
    LEFT JOIN c a ON a.file = g.file AND a.row_no = g.row_no AND a.col_no = ac.account_col
    GROUP BY g.file
)
SELECT g.file, 'RU' AS sheet, g.row_no, k.header, v.value
FROM grid g JOIN cut ON cut.file = g.file JOIN kept k ON k.file = g.file
LEFT JOIN c v ON v.file = g.file AND v.row_no = g.row_no AND v.col_no = k.col_no
WHERE cut.cut_row IS NULL OR g.row_no < cut.cut_row
