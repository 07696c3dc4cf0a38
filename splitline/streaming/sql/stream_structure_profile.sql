-- uses: json_paths
SELECT path, count(*) AS n_nodes, count(DISTINCT file_name) AS n_files,
       count(value_json) NOT IN (0, count(*)) AS has_conflict,
       CASE WHEN count(DISTINCT value_json) <= 50 THEN count(DISTINCT value_json) END::INT AS n_values
FROM json_paths
WHERE kind = 'athletes'
GROUP BY path
