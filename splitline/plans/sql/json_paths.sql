-- Every value below a record, with its path, its type and, for a scalar, its JSON text.
-- uses: export_records
WITH RECURSIVE nodes AS (
    SELECT race_id, kind, file_name, pos, inner_pos, '' AS path, doc AS node FROM export_records
    UNION ALL
    SELECT race_id, kind, file_name, pos, inner_pos,
           path || '/' || coalesce(replace(replace(unnest(json_keys(node)), '~', '~0'), '/', '~1'), '[]'),
           unnest(CASE json_type(node) WHEN 'OBJECT' THEN node -> '$.*' ELSE node -> '$[*]' END)
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT * EXCLUDE (node),
       CASE json_type(node) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       CASE WHEN json_type(node) NOT IN ('OBJECT', 'ARRAY') THEN node::VARCHAR END AS value_json
FROM nodes
WHERE path <> ''
