WITH f AS (
    SELECT *,
        (level_0 IS NULL AND (level_1 IS NOT NULL OR level_2 IS NOT NULL OR level_3 IS NOT NULL OR level_4 IS NOT NULL OR level_5 IS NOT NULL OR level_6 IS NOT NULL))
        OR (level_1 IS NULL AND (level_2 IS NOT NULL OR level_3 IS NOT NULL OR level_4 IS NOT NULL OR level_5 IS NOT NULL OR level_6 IS NOT NULL))
        OR (level_2 IS NULL AND (level_3 IS NOT NULL OR level_4 IS NOT NULL OR level_5 IS NOT NULL OR level_6 IS NOT NULL))
        OR (level_3 IS NULL AND (level_4 IS NOT NULL OR level_5 IS NOT NULL OR level_6 IS NOT NULL))
        OR (level_4 IS NULL AND (level_5 IS NOT NULL OR level_6 IS NOT NULL))
        OR (level_5 IS NULL AND level_6 IS NOT NULL) AS gap,
        coalesce(strpos(level_0, ' - ') = 0, false) OR coalesce(strpos(level_1, ' - ') = 0, false)
        OR coalesce(strpos(level_2, ' - ') = 0, false) OR coalesce(strpos(level_3, ' - ') = 0, false)
        OR coalesce(strpos(level_4, ' - ') = 0, false) OR coalesce(strpos(level_5, ' - ') = 0, false)
        OR coalesce(strpos(level_6, ' - ') = 0, false) AS no_sep
    FROM account_tree
)
SELECT level_0, level_1, level_2, level_3, level_4, level_5, level_6,
       CASE WHEN gap AND no_sep THEN 'gap,no_separator' WHEN gap THEN 'gap' ELSE 'no_separator' END AS issue
FROM f WHERE gap OR no_sep
