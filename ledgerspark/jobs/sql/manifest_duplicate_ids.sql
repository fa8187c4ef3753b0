-- uses: manifest_rejects
WITH a AS (
    SELECT m.path, r.path IS NULL AS accepted FROM manifest_file m
    LEFT JOIN manifest_rejects r ON r.path = m.path
), ids AS (
    SELECT a.path, try(json_extract_string(m.body, '$.pipelineId')) AS pipeline_id
    FROM a JOIN (SELECT path, body FROM manifest_file) m ON m.path = a.path
    WHERE a.accepted
)
SELECT pipeline_id, count(*) AS files, list_sort(list(path)) AS paths
FROM ids WHERE pipeline_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
