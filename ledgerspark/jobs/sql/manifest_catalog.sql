-- uses: manifest_rejects
SELECT json_extract_string(m.body, '$.title') AS title, json_extract_string(m.body, '$.pipelineId') AS pipelineID,
       array_to_string(CAST(json_extract_string(m.body, '$.metadata.labels[*]') AS VARCHAR[]), '|') AS tags
FROM manifest_file m
WHERE m.path NOT IN (SELECT path FROM manifest_rejects)
