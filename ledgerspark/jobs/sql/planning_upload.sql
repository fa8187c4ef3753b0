-- uses: clean_sheets, hierarchy_edges
WITH r AS (
    SELECT c.file, c.row_no,
           (SELECT trim(min(x.value), ' ') FROM clean_sheets x WHERE x.file = c.file AND x.row_no = c.row_no AND x.header = 'Account') AS account,
           (SELECT trim(min(x.value), ' ') FROM clean_sheets x WHERE x.file = c.file AND x.row_no = c.row_no AND x.header = 'Level') AS level,
           (SELECT trim(min(x.value), ' ') FROM clean_sheets x WHERE x.file = c.file AND x.row_no = c.row_no AND x.header = 'Split Label') AS split_label,
           last_day(TRY_CAST(left(c.header, 10) AS DATE)) AS period_end, c.value,
           CASE WHEN regexp_full_match(trim(c.value, ' '), '-?[0-9]+([.][0-9]+)?')
                THEN round(TRY_CAST(trim(c.value, ' ') AS DECIMAL(30, 12)), 2) END AS amount
    FROM clean_sheets c
    WHERE regexp_full_match(c.header, '[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00') AND TRY_CAST(left(c.header, 10) AS DATE) IS NOT NULL
      AND trim(c.value, ' ') <> ''
)
SELECT *, CASE WHEN amount IS NULL THEN 'bad_amount'
               WHEN account IS NULL OR account NOT IN (SELECT child_code FROM hierarchy_edges WHERE child_code IS NOT NULL) THEN 'unknown_account'
               WHEN count(*) OVER (PARTITION BY file, account, level, split_label, period_end) > 1 THEN 'repeated' END AS reason
FROM r
