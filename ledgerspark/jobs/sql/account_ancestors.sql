-- uses: hierarchy_edges
WITH RECURSIVE e AS (
    SELECT DISTINCT child_code AS c, parent_code AS p FROM hierarchy_edges
    WHERE child_code IS NOT NULL AND parent_code IS NOT NULL
), walk(code, ancestor_code, distance) AS (
    SELECT c, p, 1 FROM e
    UNION
    SELECT w.code, e.p, w.distance + 1 FROM walk w JOIN e ON e.c = w.ancestor_code
    WHERE w.distance < 64
)
SELECT code, ancestor_code, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2
