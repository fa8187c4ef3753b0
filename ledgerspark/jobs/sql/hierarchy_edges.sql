-- Adjacent level pairs of every hierarchy row, one union branch per pair.
WITH e AS (
    SELECT level_0 AS parent_name, level_1 AS child_name FROM account_tree
    UNION SELECT level_1, level_2 FROM account_tree
    UNION SELECT level_2, level_3 FROM account_tree
    UNION SELECT level_3, level_4 FROM account_tree
    UNION SELECT level_4, level_5 FROM account_tree
    UNION SELECT level_5, level_6 FROM account_tree
)
SELECT parent_name, child_name,
       trim(CASE WHEN strpos(parent_name, ' - ') > 0 THEN parent_name[1:strpos(parent_name, ' - ') - 1] ELSE parent_name END, ' ') AS parent_code,
       trim(CASE WHEN strpos(child_name, ' - ') > 0 THEN child_name[1:strpos(child_name, ' - ') - 1] ELSE child_name END, ' ') AS child_code
FROM e WHERE child_name IS NOT NULL
