-- Manifest checks in order, written with DuckDB's JSON functions.
WITH f AS (
    SELECT path, body,
           CASE WHEN body IS NULL OR body = '' THEN false ELSE coalesce(json_valid(body), false) END AS ok_json
    FROM manifest_file
), v AS (
    SELECT path, json_type(body) AS kind, json_keys(body) AS keys, json_type(body, '$.metadata') AS meta_kind,
           json_type(body, '$.metadata.labels') AS labels_kind,
           json_extract(body, '$.metadata') AS meta, json_extract(body, '$.metadata.labels') AS labels
    FROM f WHERE ok_json
), t AS (
    SELECT f.path, f.body, f.ok_json, v.kind, v.keys, v.meta_kind,
           CASE WHEN v.meta_kind = 'OBJECT' THEN json_keys(v.meta) END AS meta_keys, v.labels_kind, v.labels
    FROM f LEFT JOIN v ON v.path = f.path
), r AS (
    SELECT path,
           CASE WHEN body IS NULL THEN 'missing_file'
                WHEN body = '' THEN 'empty_file'
                WHEN NOT ok_json OR kind <> 'OBJECT' THEN 'bad_json'
                WHEN NOT (list_contains(keys, 'title') AND list_contains(keys, 'pipelineId') AND list_contains(keys, 'metadata'))
                     OR meta_kind IS DISTINCT FROM 'OBJECT' OR NOT list_contains(meta_keys, 'labels') THEN 'missing_key'
                WHEN labels_kind = 'NULL' THEN 'null_labels'
                WHEN labels_kind <> 'ARRAY'
                     OR NOT coalesce(list_bool_and(list_transform(CAST(labels AS JSON[]),
                                                                  lambda x: json_type(x) = 'VARCHAR')), true) THEN 'bad_labels'
           END AS reason
    FROM t
)
SELECT path, reason FROM r WHERE reason IS NOT NULL
