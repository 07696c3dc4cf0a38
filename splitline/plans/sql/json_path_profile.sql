-- uses: json_paths
SELECT race_id, kind, path, count(*) AS n_nodes, count(DISTINCT (file_name, pos, inner_pos)) AS n_records,
       string_agg(DISTINCT json_type, ',' ORDER BY json_type) AS json_types,
       count(value_json) NOT IN (0, count(*)) AS has_conflict,
       count(DISTINCT value_json) > 50 AS has_overflow,
       CASE WHEN NOT has_overflow
            THEN concat('[', string_agg(DISTINCT value_json, ',' ORDER BY value_json), ']') END AS values_json
FROM json_paths
GROUP BY race_id, kind, path
